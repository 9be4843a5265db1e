WITH {views}
SELECT log_name, org_id,
    timezone('UTC', date_trunc('hour', epoch_ms(source_timestamp))) AS hour_start,
    count(*) AS changes, count(*) FILTER (deleted) AS deletes
FROM all_versions WHERE source_timestamp IS NOT NULL GROUP BY ALL
