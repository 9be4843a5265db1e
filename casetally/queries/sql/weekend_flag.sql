WITH {views}
SELECT DISTINCT org_id, report_date, isodow(report_date) > 5 AS is_weekend
FROM live_orders WHERE report_date IS NOT NULL
