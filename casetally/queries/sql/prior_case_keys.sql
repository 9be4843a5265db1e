WITH {views}
SELECT org_id, case_key, max(report_date) AS last_seen_date
FROM cases WHERE case_key IS NOT NULL AND report_date BETWEEN '2026-06-06' AND '2026-07-05'
GROUP BY ALL
