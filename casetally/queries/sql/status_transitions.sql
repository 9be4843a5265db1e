WITH {views}
SELECT org_id, status AS from_status, next_status AS to_status, count(*) AS moves,
    count(DISTINCT order_id) AS orders,
    avg((epoch_us(valid_to) - epoch_us(valid_from)) / 3600e6) AS mean_hours,
    count(*) / sum(count(*)) OVER (PARTITION BY org_id, status) AS share
FROM stays WHERE valid_to IS NOT NULL GROUP BY org_id, status, next_status
