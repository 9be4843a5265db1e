WITH entries AS (
    SELECT org_id, list_no, unnest(words) AS entry
    FROM (SELECT org_id, unnest([1, 2, 3, 4, 5, 6]) AS list_no,
            unnest([authorized_statuses, nar_statuses, pending_statuses, denied_statuses,
                denial_comment_types, unassigned_labels]) AS words
          FROM tenant_settings)
)
SELECT org_id, 'no_settings' AS problem, '' AS detail
FROM order_log ANTI JOIN tenant_settings USING (org_id) WHERE org_id IS NOT NULL
UNION SELECT org_id, 'no_orders', '' FROM tenant_settings ANTI JOIN order_log USING (org_id)
UNION SELECT org_id, 'bad_time_zone', time_zone FROM tenant_settings
    WHERE time_zone NOT IN (SELECT name FROM pg_timezone_names())
UNION SELECT org_id, 'padded_entry', entry FROM entries
    WHERE regexp_matches(entry, '^[\s\v\x85\pZ]|[\s\v\x85\pZ]$')
UNION SELECT org_id, 'overlapping_status', lower(entry) FROM entries
    WHERE list_no <= 4 AND entry IS NOT NULL GROUP BY ALL HAVING count(DISTINCT list_no) > 1
