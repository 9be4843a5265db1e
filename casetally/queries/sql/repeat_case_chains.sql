WITH {views},
chained AS (
    SELECT *, (SELECT max(s.report_date) FROM dated_cases s
               WHERE s.org_id = c.org_id AND s.case_key = c.case_key
                   AND s.is_unique AND s.report_date <= c.report_date) AS first_date
    FROM dated_cases c WHERE case_key IS NOT NULL
)
SELECT org_id, case_key, first_date, max(report_date) AS last_date,
    count(DISTINCT report_date) AS days, count(DISTINCT order_id) AS orders,
    min(order_id) FILTER (report_date = first_date) AS first_order_id
FROM chained GROUP BY ALL HAVING orders >= 2
