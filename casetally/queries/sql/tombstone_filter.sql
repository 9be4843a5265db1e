WITH {views}
SELECT log_name, org_id, record_id, uuid FROM all_versions WHERE newest AND NOT deleted
