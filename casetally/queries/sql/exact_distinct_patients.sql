-- The numbers that the sketches estimate.
WITH {views}
SELECT org_id, month, count(*) AS cases, count(DISTINCT mrn) AS patients
FROM (SELECT org_id, mrn, unnest([strftime(report_date, '%Y-%m'), 'all']) AS month
      FROM dated_cases WHERE mrn IS NOT NULL)
GROUP BY ALL
