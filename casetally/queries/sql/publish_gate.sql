WITH {views},
own AS MATERIALIZED (
    SELECT *, coalesce(time_zone, 'Asia/Kolkata') AS zone FROM tenant_settings
    WHERE time_zone IS NULL OR time_zone IN (SELECT name FROM pg_timezone_names())
),
own_orders AS (
    SELECT org_id, order_id, timezone(zone, created_at)::DATE AS report_date
    FROM live_orders JOIN own USING (org_id)
)
SELECT org_id, report_date, count(order_id) AS orders,
    CASE WHEN isodow(report_date) > 5 AND skip_weekends IS NOT false THEN 'weekend'
        WHEN orders = 0 AND require_cases IS NOT false THEN 'empty' ELSE 'publish' END AS decision
FROM (SELECT * FROM own, period_days) LEFT JOIN own_orders USING (org_id, report_date)
GROUP BY org_id, report_date, skip_weekends, require_cases
