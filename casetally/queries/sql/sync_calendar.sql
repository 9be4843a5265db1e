WITH {views}
SELECT request_id, report_date, r.org_id, r.mode,
    CASE WHEN report_date IS NOT NULL THEN 'ok'
        WHEN first_date IS NULL OR last_date IS NULL THEN 'rejected' ELSE 'empty' END AS state,
    strftime(report_date, '%Y-%m_summary') AS month_label
FROM request_ranges r LEFT JOIN request_dates USING (request_id)
