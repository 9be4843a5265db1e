SELECT master_auth_status, count(*) AS log_rows,
    lower(regexp_replace(coalesce(master_auth_status, ''),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS status
FROM status_log GROUP BY master_auth_status
