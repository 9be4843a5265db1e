WITH {views}
SELECT DISTINCT org_id, report_date,
    report_date - [3, 1, 1, 1, 1, 1, 2][isodow(report_date)] AS prior_weekday
FROM live_orders WHERE report_date IS NOT NULL
