WITH {views},
zoned AS MATERIALIZED (
    SELECT * FROM live_orders LEFT JOIN tenant_settings USING (org_id)
    WHERE created_at IS NOT NULL
        AND (time_zone IS NULL OR time_zone IN (SELECT name FROM pg_timezone_names()))
)
SELECT org_id, order_id,
    timezone(coalesce(time_zone, 'Asia/Kolkata'), created_at)::DATE AS local_date,
    (local_date - report_date)::INT AS shift_days,
    isodow(local_date) > 5 AS is_weekend,
    local_date - [3, 1, 1, 1, 1, 1, 2][isodow(local_date)] AS prior_weekday,
    strftime(local_date, '%Y-%m_') || coalesce(tab_suffix, 'summary') AS month_label
FROM zoned
