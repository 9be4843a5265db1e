WITH {views}
SELECT org_id, report_date, assignee, count(*) AS orders,
    count(*) FILTER (status = 'authorized') AS authorized,
    count(*) FILTER (status = 'no_auth_required') AS nar,
    count(*) FILTER (status = 'pending') AS pending,
    count(*) FILTER (is_denial) AS denials,
    sum(if(outcome IS NULL, 0, price_usd))::BIGINT AS resolved_value_usd
FROM order_outcomes
WHERE report_date IS NOT NULL AND assignee NOT IN ('', 'unassigned', 'intake bot') GROUP BY ALL
