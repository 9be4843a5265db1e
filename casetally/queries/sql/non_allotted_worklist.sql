WITH {views}
SELECT *,
    row_number() OVER (PARTITION BY org_id ORDER BY next_service_date NULLS LAST, mrn) AS position
FROM (
    SELECT org_id, mrn, count(DISTINCT order_id) AS orders, min(report_date) AS first_report_date,
        min(date_of_service) FILTER (date_of_service >= '2026-07-06') AS next_service_date
    FROM cases WHERE mrn IS NOT NULL AND NOT allotted GROUP BY ALL
)
