WITH {views}
SELECT org_id, strftime(report_date, '%Y-%m') AS month, count(*) AS decided,
    count(*) FILTER (decision = 'authorized') AS first_authorized,
    count(*) FILTER (was_denied) AS first_denied,
    count(*) FILTER (was_denied AND status = 'authorized') AS overturned,
    count(*) FILTER (decision = 'authorized' AND status IN ('denied', 'rejected')) AS revoked,
    sum(if(was_denied AND status = 'authorized', price_usd, 0))::BIGINT AS recovered_usd,
    first_authorized / nullif(first_authorized + first_denied, 0) AS true_first_pass
FROM (SELECT *, decision IN ('denied', 'rejected') AS was_denied FROM first_decisions)
JOIN order_statuses USING (org_id, order_id)
WHERE report_date IS NOT NULL GROUP BY 1, 2
