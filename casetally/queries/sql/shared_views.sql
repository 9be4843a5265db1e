-- Common table expressions that the other files include. They see the log rows that had arrived by
-- the time in the one-row table "horizon". [\s\v\x85\pZ] is Unicode white space.
order_versions AS (
    SELECT *,
        coalesce(change_type = 'DELETE', false) AS deleted,
        row_number() OVER oldest_first AS version_no,
        version_no = count(*) OVER (PARTITION BY org_id, order_id) AS newest,
        timezone('Asia/Kolkata', created_at)::DATE AS report_date,
        lower(regexp_replace(coalesce(assigned_to_name, ''),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS assignee
    FROM (SELECT DISTINCT * FROM order_log
          WHERE org_id IS NOT NULL AND ingested_at <= (SELECT arrived_by FROM horizon))
    WINDOW oldest_first AS (PARTITION BY org_id, order_id ORDER BY source_timestamp NULLS FIRST,
        change_sequence_number NULLS FIRST, uuid NULLS FIRST, change_type NULLS FIRST)
),
status_versions AS (
    SELECT *,
        coalesce(change_type = 'DELETE', false) AS deleted,
        row_number() OVER oldest_first AS version_no,
        version_no = count(*) OVER (PARTITION BY org_id, order_id) AS newest,
        timezone('UTC', epoch_ms(source_timestamp)) AS changed_at,
        lower(regexp_replace(coalesce(master_auth_status, ''),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS status
    FROM (SELECT DISTINCT * FROM status_log
          WHERE org_id IS NOT NULL AND ingested_at <= (SELECT arrived_by FROM horizon))
    WINDOW oldest_first AS (PARTITION BY org_id, order_id ORDER BY source_timestamp NULLS FIRST,
        change_sequence_number NULLS FIRST, uuid NULLS FIRST, change_type NULLS FIRST)
),
demographics_versions AS (
    SELECT *,
        coalesce(change_type = 'DELETE', false) AS deleted,
        row_number() OVER oldest_first AS version_no,
        version_no = count(*) OVER (PARTITION BY org_id, id) AS newest
    FROM (SELECT DISTINCT * FROM demographics_log
          WHERE org_id IS NOT NULL AND ingested_at <= (SELECT arrived_by FROM horizon))
    WINDOW oldest_first AS (PARTITION BY org_id, id ORDER BY source_timestamp NULLS FIRST,
        change_sequence_number NULLS FIRST, uuid NULLS FIRST, change_type NULLS FIRST)
),
comment_versions AS (
    SELECT *,
        coalesce(change_type = 'DELETE', false) AS deleted,
        row_number() OVER oldest_first AS version_no,
        version_no = count(*) OVER (PARTITION BY org_id, id) AS newest,
        lower(regexp_replace(coalesce(comment_type, ''),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS kind
    FROM (SELECT DISTINCT * FROM comment_log
          WHERE org_id IS NOT NULL AND ingested_at <= (SELECT arrived_by FROM horizon))
    WINDOW oldest_first AS (PARTITION BY org_id, id ORDER BY source_timestamp NULLS FIRST,
        change_sequence_number NULLS FIRST, uuid NULLS FIRST, change_type NULLS FIRST)
),
all_rows AS (
    SELECT 'order_log' AS log_name, order_id AS record_id, * FROM order_log
    UNION ALL BY NAME SELECT 'status_log' AS log_name, order_id AS record_id, * FROM status_log
    UNION ALL BY NAME
    SELECT 'demographics_log' AS log_name, id AS record_id, * FROM demographics_log
    UNION ALL BY NAME SELECT 'comment_log' AS log_name, id AS record_id, * FROM comment_log
),
all_versions AS (
    SELECT 'order_log' AS log_name, order_id AS record_id, * FROM order_versions
    UNION ALL BY NAME SELECT 'status_log' AS log_name, order_id AS record_id, * FROM status_versions
    UNION ALL BY NAME
    SELECT 'demographics_log' AS log_name, id AS record_id, * FROM demographics_versions
    UNION ALL BY NAME SELECT 'comment_log' AS log_name, id AS record_id, * FROM comment_versions
),
default_card(rule_no, modality, pattern, value_usd) AS (
    VALUES (1, 'pet', 'pet', 5500), (2, 'mri', 'mri', 3000),
        (3, 'ct', '\bct\b|computed tomography', 1000), (4, 'nuclear', '\bnm\b|nuclear', 2000),
        (5, 'mammography', 'mammo', 300), (6, 'ultrasound', '\bus\b|ultrasound', 300),
        (7, 'xray', 'x-?ray', 300)
),
rule_hits AS (
    SELECT * FROM (SELECT DISTINCT regimen_name FROM order_log), default_card
    WHERE regexp_matches(regimen_name, pattern, 'i')
),
live_orders AS (
    SELECT o.*,
        assignee NOT IN ('', 'unassigned') AS allotted,
        regexp_replace(coalesce(o.regimen_name, ''),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS trimmed_name,
        coalesce(hit.modality, 'other') AS modality,
        coalesce(hit.value_usd, 0)::BIGINT AS price_usd
    FROM order_versions o
    LEFT JOIN (SELECT DISTINCT ON (regimen_name) * FROM rule_hits ORDER BY rule_no) hit
        USING (regimen_name)
    WHERE newest AND NOT deleted
),
live_statuses AS (SELECT * FROM status_versions WHERE newest AND NOT deleted),
live_comments AS (SELECT * FROM comment_versions WHERE newest AND NOT deleted),
charts AS (
    SELECT org_id, order_id, id AS demographics_id, patient_id AS chart_mrn
    FROM demographics_versions WHERE newest AND NOT deleted
),
order_statuses AS (
    SELECT o.*, coalesce(s.status, '') AS status
    FROM live_orders o LEFT JOIN live_statuses s USING (org_id, order_id)
),
order_outcomes AS (
    SELECT *,
        status IN ('denied', 'rejected') OR denial_comments > 0 AS is_denial,
        CASE WHEN status = 'authorized' THEN 'auth' WHEN status = 'no_auth_required' THEN 'nar'
            WHEN is_denial THEN 'denial' END AS outcome
    FROM (SELECT *, (SELECT count(*) FROM live_comments c WHERE kind = 'denial'
                     AND c.org_id = o.org_id AND c.order_id = o.order_id) AS denial_comments
          FROM order_statuses o)
),
cases AS (
    SELECT *,
        coalesce(chart_mrn, patient_id) AS mrn,
        coalesce(regimen_name, '') || '|' || mrn || '|' || coalesce(date_of_service::TEXT, '')
            AS case_key
    FROM live_orders LEFT JOIN charts USING (org_id, order_id)
),
dated_cases AS (
    SELECT *, coalesce(report_date - last_seen_date > 30, true) AS is_unique
    FROM (SELECT *, (SELECT max(e.report_date) FROM cases e
                     WHERE e.org_id = c.org_id AND e.case_key = c.case_key
                         AND e.report_date < c.report_date) AS last_seen_date
          FROM cases c WHERE report_date IS NOT NULL)
),
day_counts AS (
    SELECT org_id, c.report_date,
        count(*) AS cases_added,
        count(*) FILTER (is_unique) AS unique_cases_added,
        count(*) FILTER (c.allotted) AS allotted_cases,
        round(allotted_cases / cases_added * 100, 1) AS allotted_cases_pct,
        coalesce(string_agg(DISTINCT mrn, ', ' ORDER BY mrn) FILTER (NOT c.allotted), '')
            AS non_allotted_mrns,
        count(*) FILTER (status = 'authorized') AS authorized_count,
        count(*) FILTER (status = 'no_auth_required') AS nar_count,
        count(*) FILTER (status = 'pending') AS auth_pending_count,
        count(*) FILTER (is_denial) AS denial_count,
        round(authorized_count / nullif(authorized_count + denial_count, 0) * 100, 1)
            AS first_pass_approval_rate_pct
    FROM dated_cases c JOIN order_outcomes USING (org_id, order_id)
    GROUP BY org_id, c.report_date
),
day_figures AS (
    SELECT * FROM day_counts JOIN (
        SELECT org_id, report_date,
            sum(if(outcome = 'denial', price_usd, 0))::BIGINT AS denial_value_usd,
            sum(if(outcome IS NOT NULL, price_usd, 0))::BIGINT AS total_scans_value_usd
        FROM order_outcomes GROUP BY ALL
    ) USING (org_id, report_date)
),
weekday_rows AS (
    SELECT * EXCLUDE (allotted_cases)
            REPLACE (coalesce(first_pass_approval_rate_pct, 0) AS first_pass_approval_rate_pct),
        TIMESTAMPTZ '2026-07-06 05:30:00+00' AS last_updated,
        strftime(report_date, '%Y-%m_summary') AS month_label
    FROM day_figures WHERE isodow(report_date) <= 5
),
period_rows AS (SELECT * FROM weekday_rows WHERE report_date BETWEEN '2026-03-01' AND '2026-07-06'),
period_counts AS (SELECT * FROM day_counts WHERE report_date BETWEEN '2026-03-01' AND '2026-07-06'),
period_days AS (
    SELECT day::DATE AS report_date
    FROM generate_series(DATE '2026-03-01', DATE '2026-07-06', INTERVAL 1 DAY) days(day)
),
tenant_days AS (SELECT * FROM (SELECT DISTINCT org_id FROM order_versions), period_days),
daily_intake AS (
    SELECT org_id, report_date, count(order_id) AS orders,
        count(*) FILTER (allotted) AS allotted_orders
    FROM tenant_days LEFT JOIN live_orders USING (org_id, report_date) GROUP BY ALL
),
every_day AS (
    SELECT org_id, report_date,
        coalesce(cases_added, 0) AS cases_added,
        coalesce(unique_cases_added, 0) AS unique_cases_added,
        allotted_cases_pct,
        coalesce(non_allotted_mrns, '') AS non_allotted_mrns,
        coalesce(authorized_count, 0) AS authorized_count,
        coalesce(nar_count, 0) AS nar_count,
        coalesce(auth_pending_count, 0) AS auth_pending_count,
        coalesce(denial_count, 0) AS denial_count,
        first_pass_approval_rate_pct
    FROM tenant_days LEFT JOIN day_counts USING (org_id, report_date)
),
first_decisions AS (
    SELECT DISTINCT ON (org_id, order_id) org_id, order_id, status AS decision,
        changed_at AS decided_at, timezone('Asia/Kolkata', changed_at)::DATE AS decided_on
    FROM status_versions
    WHERE NOT deleted AND changed_at IS NOT NULL
        AND status IN ('authorized', 'no_auth_required', 'denied', 'rejected')
    ORDER BY version_no
),
turnarounds AS (
    SELECT *, (epoch_us(decided_at) - epoch_us(created_at)) / 3600e6 AS hours
    FROM live_orders JOIN first_decisions USING (org_id, order_id) WHERE decided_at >= created_at
),
status_steps AS (
    SELECT org_id, order_id, changed_at, if(deleted, NULL, status) AS status,
        row_number() OVER (PARTITION BY org_id, order_id ORDER BY version_no) AS step
    FROM status_versions WHERE changed_at IS NOT NULL
),
stays AS (
    SELECT run.*, ending.changed_at AS valid_to, ending.status AS next_status
    FROM (
        SELECT org_id, order_id, status, min(changed_at) AS valid_from, count(*) AS versions,
            max(step) AS last_step
        FROM (SELECT *, step - row_number() OVER (PARTITION BY org_id, order_id, status
                                                  ORDER BY step) AS island
              FROM status_steps WHERE status IS NOT NULL)
        GROUP BY org_id, order_id, status, island
    ) run
    LEFT JOIN status_steps ending ON ending.org_id = run.org_id
        AND ending.order_id = run.order_id AND ending.step = run.last_step + 1
),
sheet_dates AS (
    SELECT *, CASE
        WHEN regexp_full_match(clean[1], '\d{4}-\d\d-\d\d') THEN try_cast(clean[1] AS DATE)
        WHEN regexp_full_match(clean[1], '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(clean[1], '%m/%d/%Y')::DATE
        WHEN numbers[1] > 30000 AND numbers[1] < 60000
            THEN DATE '1899-12-30' + floor(numbers[1])::INT
        END AS report_date
    FROM (SELECT *,
            [if(regexp_full_match(c, '\d+(\.\d+)?'), try_cast(c AS DOUBLE), 0) FOR c IN clean]
                AS numbers,
            [if(regexp_full_match(c, '\d{1,18}'), try_cast(c AS BIGINT), 0) FOR c IN clean]
                AS integers
          FROM (SELECT *, [regexp_replace(c, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
                           FOR c IN cells] AS clean
                FROM sheet_rows))
),
imported_rows AS (
    SELECT DISTINCT ON (org_id, report_date) org_id, report_date,
        coalesce(integers[2], 0) AS cases_added,
        coalesce(integers[3], 0) AS unique_cases_added,
        coalesce(numbers[4], 0) AS allotted_cases_pct,
        coalesce(cells[5], '') AS non_allotted_mrns,
        coalesce(integers[6], 0) AS authorized_count,
        coalesce(integers[7], 0) AS nar_count,
        coalesce(integers[8], 0) AS auth_pending_count,
        coalesce(integers[9], 0) AS denial_count,
        coalesce(numbers[10], 0) AS first_pass_approval_rate_pct,
        coalesce(integers[11], 0) AS denial_value_usd,
        coalesce(integers[12], 0) AS total_scans_value_usd,
        CASE WHEN regexp_full_match(cells[13], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z')
            THEN timezone('UTC', try_strptime(cells[13], '%Y-%m-%dT%H:%M:%S.%gZ'))
            END AS last_updated,
        tab_name AS month_label
    FROM sheet_dates WHERE row_no > 1 AND tab_name = strftime(report_date, '%Y-%m_summary')
    ORDER BY row_no
),
request_ranges AS (
    SELECT *,
        CASE WHEN mode = 'backfill' THEN dates[2]
            WHEN mode = 'rolling' AND (len(args) = 1 OR args[2] = '') THEN today - 29
            WHEN mode = 'rolling' AND regexp_full_match(args[2], '\d{1,4}')
                THEN today + 1 - args[2]::INT
            WHEN len(args) = 0 THEN today - [3, 1, 1, 1, 1, 1, 2][isodow(today)]
            ELSE dates[1] END AS first_date,
        CASE mode WHEN 'rolling' THEN today WHEN 'backfill' THEN dates[least(len(args), 3)]
            ELSE first_date END AS last_date
    FROM (SELECT *,
            timezone('Asia/Kolkata', requested_at)::DATE AS today,
            if(args[1] IN ('rolling', 'backfill'), args[1], 'single') AS mode,
            [if(regexp_full_match(a, '\d{4}-\d\d-\d\d'), try_cast(a AS DATE), NULL) FOR a IN args]
                AS dates
          FROM sync_requests)
),
request_dates AS (
    SELECT request_id, org_id, mode, requested_at, day::DATE AS report_date
    FROM request_ranges, generate_series(first_date, last_date, INTERVAL 1 DAY) days(day)
    WHERE mode = 'single' OR isodow(day) <= 5
)
