WITH {views}
SELECT log_name, org_id, record_id, source_timestamp, change_sequence_number, uuid, change_type
FROM all_versions WHERE newest
