-- SQL cannot test a pattern without failing on it, so all patterns are taken to be valid.
WITH {views},
own AS MATERIALIZED (
    SELECT org_id,
        coalesce(time_zone, 'Asia/Kolkata') AS zone,
        coalesce(tab_suffix, 'summary') AS suffix,
        coalesce(require_cases, true) AS needs_cases,
        coalesce(lookback_days, 30) AS lookback,
        coalesce(rolling_days, 30) AS rolling,
        [lower(w) FOR w IN coalesce(authorized_statuses, ['authorized'])] AS auth_words,
        [lower(w) FOR w IN coalesce(nar_statuses, ['no_auth_required'])] AS nar_words,
        [lower(w) FOR w IN coalesce(pending_statuses, ['pending'])] AS pending_words,
        [lower(w) FOR w IN coalesce(denied_statuses, ['denied', 'rejected'])] AS denied_words,
        [lower(w) FOR w IN coalesce(denial_comment_types, ['denial'])] AS comment_words,
        [lower(w) FOR w IN coalesce(unassigned_labels, ['', 'unassigned'])] AS nobody_words
    FROM tenant_settings
    WHERE time_zone IS NULL OR time_zone IN (SELECT name FROM pg_timezone_names())
),
own_orders AS (
    SELECT org_id, order_id, lookback,
        timezone(zone, created_at)::DATE AS report_date,
        NOT list_contains(nobody_words, assignee) AS allotted,
        list_contains(auth_words, status) AS is_auth,
        list_contains(nar_words, status) AS is_nar,
        list_contains(pending_words, status) AS is_pending,
        list_contains(denied_words, status) OR EXISTS (
            SELECT 1 FROM live_comments c WHERE c.org_id = o.org_id AND c.order_id = o.order_id
                AND list_contains(comment_words, kind)) AS is_denial,
        if(org_id IN (SELECT org_id FROM rate_rules), (
            SELECT coalesce(arg_min(value_usd, rule_no), 0) FROM rate_rules r
            WHERE r.org_id = o.org_id AND trimmed_name <> ''
                AND regexp_matches(trimmed_name, if(flags LIKE '%i%', '(?i)', '') || pattern)
        ), price_usd) AS price
    FROM order_statuses o JOIN own USING (org_id)
),
own_cases AS (SELECT o.*, mrn, case_key FROM own_orders o JOIN cases USING (org_id, order_id)),
flagged AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM own_cases e WHERE e.org_id = c.org_id AND e.case_key = c.case_key
            AND c.report_date - e.report_date BETWEEN 1 AND c.lookback) AS is_unique
    FROM own_cases c
),
dollars AS (
    SELECT org_id, report_date,
        sum(price) FILTER (is_denial AND NOT is_auth AND NOT is_nar) AS denied,
        sum(price) FILTER (is_denial OR is_auth OR is_nar) AS resolved
    FROM own_orders GROUP BY ALL
),
own_days AS (
    SELECT *, timezone(zone, TIMESTAMPTZ '2026-07-06 05:30:00+00')::DATE - back::INT AS report_date
    FROM own, range(rolling) offsets(back)
)
SELECT org_id, report_date,
    count(order_id) AS cases_added,
    count(*) FILTER (is_unique) AS unique_cases_added,
    coalesce(round(count(*) FILTER (allotted) / nullif(cases_added, 0) * 100, 1), 0)
        AS allotted_cases_pct,
    coalesce(string_agg(DISTINCT mrn, ', ' ORDER BY mrn) FILTER (NOT allotted), '')
        AS non_allotted_mrns,
    count(*) FILTER (is_auth) AS authorized_count,
    count(*) FILTER (is_nar) AS nar_count,
    count(*) FILTER (is_pending) AS auth_pending_count,
    count(*) FILTER (is_denial) AS denial_count,
    coalesce(round(authorized_count / nullif(authorized_count + denial_count, 0) * 100, 1), 0)
        AS first_pass_approval_rate_pct,
    coalesce(max(denied), 0)::BIGINT AS denial_value_usd,
    coalesce(max(resolved), 0)::BIGINT AS total_scans_value_usd,
    TIMESTAMPTZ '2026-07-06 05:30:00+00' AS last_updated,
    strftime(report_date, '%Y-%m_') || suffix AS month_label
FROM own_days
LEFT JOIN flagged USING (org_id, report_date)
LEFT JOIN dollars USING (org_id, report_date)
WHERE isodow(report_date) <= 5
GROUP BY org_id, report_date, suffix, needs_cases
HAVING cases_added > 0 OR NOT needs_cases
