WITH {views},
typed AS (
    SELECT *, CASE WHEN isodow(report_date) > 5 THEN 'weekend'
        WHEN allotted_orders = 0 THEN 'holiday' ELSE 'workday' END AS day_type
    FROM daily_intake
)
SELECT *, (SELECT max(e.report_date) FROM typed e WHERE e.org_id = d.org_id
           AND e.day_type = 'workday' AND e.report_date < d.report_date) AS prior_workday
FROM typed d
