WITH {views}
SELECT w.* REPLACE (requested_at AS last_updated)
FROM weekday_rows w
JOIN (SELECT org_id, report_date, max(requested_at) AS requested_at FROM request_dates GROUP BY ALL)
    USING (org_id, report_date)
