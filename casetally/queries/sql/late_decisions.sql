WITH {views}
SELECT org_id, strftime(date_of_service, '%Y-%m') AS month, count(*) AS appointments,
    count(*) FILTER (decided_on > date_of_service) AS decided_late,
    count(*) - count(decided_on) AS undecided,
    sum(if(decided_on <= date_of_service, 0, price_usd))::BIGINT AS exposed_usd
FROM order_statuses LEFT JOIN first_decisions USING (org_id, order_id)
WHERE date_of_service < '2026-07-06' AND status <> 'cancelled' GROUP BY ALL
