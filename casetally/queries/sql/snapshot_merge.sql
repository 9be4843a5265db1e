WITH {views},
after_each_load AS (
    SELECT log_name, org_id, record_id, max(version_no) AS held
    FROM all_versions, (VALUES (TIMESTAMPTZ '2026-05-13 00:00:00+00'),
        (TIMESTAMPTZ '2026-06-22 00:00:00+00'), (TIMESTAMPTZ 'infinity')) loads(ends_at)
    WHERE ingested_at < ends_at
    GROUP BY log_name, org_id, record_id, ends_at
)
SELECT log_name, org_id, record_id, uuid, deleted, count(DISTINCT held) AS writes
FROM all_versions JOIN after_each_load USING (log_name, org_id, record_id)
WHERE newest GROUP BY ALL
