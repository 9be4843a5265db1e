WITH {views},
pending AS (
    SELECT org_id, timezone('Asia/Kolkata', valid_from)::DATE AS came,
        timezone('Asia/Kolkata', valid_to)::DATE AS went
    FROM stays WHERE status = 'pending'
)
SELECT org_id, day, count(*) FILTER (came = day) AS entered, count(*) FILTER (went = day) AS exited,
    count(*) FILTER (came <= day AND (went IS NULL OR went > day)) AS backlog
FROM (SELECT org_id, report_date AS day
      FROM (SELECT DISTINCT org_id FROM status_versions), period_days)
LEFT JOIN pending USING (org_id)
WHERE day <= '2026-07-05' GROUP BY ALL
