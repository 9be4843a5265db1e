WITH {views}
SELECT org_id, order_id, count(status) > 0 AS by_status, count(kind) > 0 AS by_comment,
    count(*) AS signals, timezone('UTC', epoch_ms(min(source_timestamp))) AS first_signal_at
FROM all_versions
WHERE NOT deleted AND order_id IS NOT NULL AND (status IN ('denied', 'rejected') OR kind = 'denial')
GROUP BY ALL
