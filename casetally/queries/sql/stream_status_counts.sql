WITH {views}
SELECT org_id, status, count(*) AS orders FROM live_statuses GROUP BY ALL
