WITH {views}
SELECT org_id, order_id, timezone('UTC', epoch_ms(first_seen)) AS first_seen_at,
    timezone('UTC', epoch_ms(assigned)) AS assigned_at
FROM (
    SELECT org_id, order_id, min(source_timestamp) AS first_seen, first_seen + 86400000 AS deadline,
        min(source_timestamp) FILTER (assignee NOT IN ('', 'unassigned')) AS assigned
    FROM order_versions WHERE NOT deleted GROUP BY org_id, order_id
) o
WHERE deadline <= epoch_ms(TIMESTAMPTZ '2026-07-06 05:30:00+00')
    AND (assigned IS NULL OR assigned > deadline)
    AND NOT EXISTS (SELECT 1 FROM order_versions d WHERE d.org_id = o.org_id
        AND d.order_id = o.order_id AND d.deleted AND d.source_timestamp <= deadline)
