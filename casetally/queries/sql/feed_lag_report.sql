WITH {views}
SELECT log_name, timezone('UTC', ingested_at)::DATE AS day, count(*) AS changes,
    count(*) FILTER (lag_seconds > 3600) AS late, count(*) FILTER (overtaken) AS out_of_order,
    avg(lag_seconds) AS mean_lag_seconds, max(lag_seconds) AS max_lag_seconds
FROM (
    SELECT *, (epoch_us(ingested_at) - source_timestamp * 1000) / 1e6 AS lag_seconds,
        ingested_at > min(ingested_at) OVER (PARTITION BY log_name, org_id, record_id
            ORDER BY version_no DESC) AS overtaken
    FROM all_versions
) GROUP BY ALL
