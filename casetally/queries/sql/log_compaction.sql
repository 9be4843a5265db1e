WITH {views}
SELECT log_name, org_id, record_id, uuid, change_type, ingested_at
FROM (SELECT *, ingested_at > TIMESTAMPTZ '2026-06-06 05:30:00+00' AS recent FROM all_versions)
QUALIFY recent
    OR version_no = max(version_no) OVER (PARTITION BY log_name, org_id, record_id, recent)
