WITH {views}
SELECT org_id, order_id, report_date, outcome AS row_type, regimen_name
FROM order_outcomes WHERE outcome IS NOT NULL AND report_date IS NOT NULL
