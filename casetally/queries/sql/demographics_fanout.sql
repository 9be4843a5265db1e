WITH {views}
SELECT org_id, order_id, report_date, count(*) - 1 AS extra_cases,
    count(DISTINCT mrn) AS distinct_mrns,
    coalesce(string_agg(DISTINCT mrn, ', ' ORDER BY mrn), '') AS mrns
FROM cases GROUP BY ALL HAVING count(*) >= 2
