-- SQL cannot test a pattern without failing on it, so all patterns are taken to be valid.
WITH {views},
own AS MATERIALIZED (
    SELECT org_id,
        coalesce(time_zone, 'Asia/Kolkata') AS zone,
        [lower(w) FOR w IN coalesce(authorized_statuses, ['authorized'])
            || coalesce(nar_statuses, ['no_auth_required'])] AS cleared_words,
        [lower(w) FOR w IN coalesce(denied_statuses, ['denied', 'rejected'])] AS denied_words,
        [lower(w) FOR w IN coalesce(unassigned_labels, ['', 'unassigned'])] AS nobody_words
    FROM tenant_settings
    WHERE time_zone IS NULL OR time_zone IN (SELECT name FROM pg_timezone_names())
),
firings AS MATERIALIZED (
    SELECT alert, timezone('Asia/Kolkata', day::DATE + clock) AS fired_at
    FROM generate_series(DATE '2026-06-29', DATE '2026-07-05', INTERVAL 1 DAY) days(day),
        (VALUES ('open', TIME '09:00:00', 5), ('uncovered', TIME '09:00:00', 5),
            ('unworked', TIME '22:00:00', 7)) alerts(alert, clock, last_weekday)
    WHERE isodow(day) <= last_weekday
),
seen AS MATERIALIZED (
    SELECT * FROM all_versions JOIN firings ON ingested_at <= fired_at
    QUALIFY NOT deleted AND version_no
        = max(version_no) OVER (PARTITION BY log_name, org_id, record_id, alert, fired_at)
),
seen_orders AS (
    SELECT o.* REPLACE (coalesce(s.status, '') AS status),
        regexp_replace(o.regimen_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS name,
        EXISTS (SELECT 1 FROM seen c WHERE c.log_name = 'comment_log' AND c.org_id = o.org_id
                    AND c.order_id = o.order_id AND c.fired_at = o.fired_at) AS commented
    FROM (SELECT * FROM seen WHERE log_name = 'order_log') o
    LEFT JOIN (SELECT * FROM seen WHERE log_name = 'status_log') s
        USING (org_id, order_id, alert, fired_at)
),
cards AS (
    SELECT org_id, rule_no, if(flags LIKE '%i%', '(?i)', '') || pattern AS regex, value_usd
    FROM rate_rules
    UNION ALL
    SELECT org_id, rule_no, '(?i)' || pattern, value_usd FROM own, default_card
    WHERE org_id NOT IN (SELECT org_id FROM rate_rules)
),
prices AS (
    SELECT org_id, name, arg_min(value_usd, rule_no) AS price
    FROM (SELECT DISTINCT org_id, name FROM seen_orders) JOIN cards USING (org_id)
    WHERE name <> '' AND regexp_matches(name, regex) GROUP BY ALL
),
flagged AS (
    SELECT * FROM seen_orders JOIN own USING (org_id) LEFT JOIN prices USING (org_id, name)
    WHERE CASE alert
        WHEN 'open' THEN created_at <= fired_at
            AND NOT list_contains(cleared_words || denied_words || ['cancelled'], status)
        WHEN 'uncovered' THEN date_of_service - timezone(zone, fired_at)::DATE BETWEEN 0 AND 13
            AND NOT list_contains(cleared_words || ['cancelled'], status)
        ELSE created_at <= fired_at AND status IN ('', 'new') AND NOT commented END
)
SELECT org_id, alert, fired_at, count(order_id) AS orders,
    count(*) FILTER (list_contains(nobody_words, assignee)) AS unassigned,
    coalesce(sum(price), 0)::BIGINT AS value_usd
FROM (SELECT org_id, firings.* FROM own, firings) LEFT JOIN flagged USING (org_id, alert, fired_at)
GROUP BY ALL
