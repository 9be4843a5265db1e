WITH {views},
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY log_name, record_id
        ORDER BY source_timestamp NULLS FIRST, change_sequence_number NULLS FIRST,
            uuid NULLS FIRST, change_type NULLS FIRST) AS place
    FROM all_rows
),
newest AS (
    SELECT DISTINCT ON (log_name, org_id, record_id) * FROM ranked
    WHERE org_id IS NOT NULL ORDER BY place DESC
)
SELECT DISTINCT ON (log_name, n.org_id, record_id) log_name, n.org_id, record_id,
    n.uuid AS live_uuid, d.uuid AS delete_uuid, d.org_id AS delete_org_id
FROM newest n JOIN ranked d USING (log_name, record_id)
WHERE n.change_type IS DISTINCT FROM 'DELETE' AND d.change_type = 'DELETE'
    AND d.org_id IS DISTINCT FROM n.org_id AND d.place > n.place
ORDER BY d.place DESC
