WITH horizon AS (SELECT TIMESTAMPTZ '2026-07-06 09:00:00+05:30' AS arrived_by), {views_at_horizon}
SELECT org_id,
    CASE WHEN age <= 2 THEN '0-2' WHEN age <= 7 THEN '3-7' WHEN age <= 30 THEN '8-30' ELSE '31+' END
        AS age_band,
    count(*) AS open_orders, count(*) FILTER (NOT allotted) AS unassigned,
    sum(price_usd)::BIGINT AS value_usd, min(created_at) AS oldest_created_at
FROM (SELECT *, DATE '2026-07-06' - report_date AS age FROM order_statuses), horizon
WHERE created_at <= arrived_by
    AND status NOT IN ('authorized', 'no_auth_required', 'denied', 'rejected', 'cancelled')
GROUP BY ALL
