WITH horizon AS (SELECT TIMESTAMPTZ '2026-07-06 09:00:00+05:30' AS arrived_by), {views_at_horizon}
SELECT org_id, date_of_service, count(*) AS orders, count(*) FILTER (cleared) AS covered,
    covered / orders AS covered_share, sum(if(cleared, 0, price_usd))::BIGINT AS at_risk_usd
FROM (SELECT *, status IN ('authorized', 'no_auth_required') AS cleared FROM order_statuses)
WHERE date_of_service BETWEEN '2026-07-06' AND '2026-07-19' AND status <> 'cancelled'
GROUP BY org_id, date_of_service
