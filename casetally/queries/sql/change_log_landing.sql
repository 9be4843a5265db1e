WITH {views}
SELECT log_name, org_id, sum(copies)::BIGINT AS delivered_rows, count(*) AS stored_rows,
    count(DISTINCT record_id) AS records, count(*) FILTER (change_type = 'DELETE') AS deletes,
    count(*) FILTER (source_timestamp IS NULL) AS undated_rows, max(ingested_at) AS last_ingested_at
FROM (SELECT *, count(*) AS copies FROM all_rows GROUP BY ALL)
GROUP BY ALL
