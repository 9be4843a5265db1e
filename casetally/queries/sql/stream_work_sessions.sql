WITH {views},
touches AS (
    SELECT *, coalesce(source_timestamp - lag(source_timestamp) OVER (PARTITION BY org_id, order_id
        ORDER BY source_timestamp) >= 1800000, true) AS opens
    FROM all_versions
    WHERE log_name IN ('status_log', 'comment_log')
        AND order_id IS NOT NULL AND source_timestamp IS NOT NULL
)
SELECT org_id, order_id, timezone('UTC', epoch_ms(min(source_timestamp))) AS started_at,
    timezone('UTC', epoch_ms(max(source_timestamp))) AS ended_at,
    count(*) FILTER (log_name = 'status_log') AS status_touches,
    count(*) FILTER (log_name = 'comment_log') AS comment_touches
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY org_id, order_id ORDER BY source_timestamp)
          AS session_no
      FROM touches)
GROUP BY org_id, order_id, session_no
