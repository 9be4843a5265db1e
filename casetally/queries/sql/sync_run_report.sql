WITH {views}
SELECT request_id, d.report_date, r.org_id, r.mode,
    CASE WHEN first_date IS NULL OR last_date IS NULL THEN 'rejected'
        WHEN d.report_date IS NULL THEN 'no_dates'
        WHEN NOT EXISTS (SELECT 1 FROM order_log o WHERE o.org_id = r.org_id) THEN 'unknown_tenant'
        WHEN isodow(d.report_date) > 5 THEN 'weekend'
        WHEN cases_added IS NULL THEN 'no_cases'
        WHEN row_number() OVER (PARTITION BY r.org_id, d.report_date
                                ORDER BY r.requested_at, request_id) > 1 THEN 'replaced'
        ELSE 'added' END AS outcome,
    month_label, cases_added, denial_value_usd, total_scans_value_usd,
    CASE WHEN first_date IS NOT NULL AND last_date IS NOT NULL THEN NULL
        WHEN r.mode = 'rolling' THEN 'the number of days must be one to four digits'
        WHEN r.mode = 'single' THEN 'expected rolling, backfill or a real date written YYYY-MM-DD'
        WHEN len(args) = 1 THEN 'backfill needs a start date'
        ELSE 'start and end must be real dates written YYYY-MM-DD' END AS reason
FROM request_ranges r
LEFT JOIN request_dates d USING (request_id)
LEFT JOIN weekday_rows w ON w.org_id = r.org_id AND w.report_date = d.report_date
