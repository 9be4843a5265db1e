WITH {views},
hours AS MATERIALIZED (
    SELECT log_name, date_trunc('hour', epoch_ms(source_timestamp)) AS hour,
        count(*) FILTER (epoch_ms(ingested_at) - source_timestamp > 3600000) AS held,
        count(*) - held AS punctual
    FROM all_rows WHERE org_id IS NOT NULL AND source_timestamp IS NOT NULL GROUP BY log_name, hour
),
stalled AS (
    SELECT *, lag(hour) OVER (PARTITION BY log_name ORDER BY hour) AS stalled_before
    FROM hours WHERE held > punctual
),
openings AS (
    SELECT log_name, hour AS began FROM stalled s
    WHERE stalled_before IS NULL OR 10 < (
        SELECT sum(punctual) FROM hours h
        WHERE h.log_name = s.log_name AND h.hour > s.stalled_before AND h.hour < s.hour)
)
SELECT s.log_name, timezone('UTC', began) AS stalled_from,
    timezone('UTC', max(hour) + INTERVAL 1 HOUR) AS stalled_until,
    sum(held)::BIGINT AS held_rows, sum(punctual)::BIGINT AS punctual_rows
FROM stalled s ASOF JOIN openings o ON s.log_name = o.log_name AND hour >= began
GROUP BY s.log_name, began
HAVING held_rows > 10 AND max(hour) >= began + INTERVAL 2 HOUR
