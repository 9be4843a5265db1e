WITH {views}
SELECT log_name, org_id, count(*) AS log_rows FROM all_rows WHERE org_id IS NOT NULL GROUP BY ALL
