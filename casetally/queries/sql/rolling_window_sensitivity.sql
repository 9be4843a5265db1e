WITH {views},
frozen AS (
    SELECT *,
        timezone('Asia/Kolkata', report_date + rolling_days - 1 + INTERVAL 11 HOUR) AS last_run
    FROM order_statuses, unnest([7, 14, 30, 45, 60]) lengths(rolling_days)
    WHERE isodow(report_date) <= 5 AND report_date + rolling_days <= '2026-07-06'
),
compared AS (
    SELECT *, status <> (
        SELECT coalesce(arg_max(if(s.deleted, '', s.status), s.version_no), '')
        FROM status_versions s
        WHERE s.org_id = o.org_id AND s.order_id = o.order_id AND s.ingested_at <= last_run
    ) AS stale
    FROM frozen o
)
SELECT org_id, rolling_days, count(*) AS frozen_orders, count(*) FILTER (stale) AS stale_orders,
    stale_orders / frozen_orders AS stale_share
FROM compared GROUP BY org_id, rolling_days
