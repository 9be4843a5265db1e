WITH {views}
SELECT org_id,
    row_number() OVER (PARTITION BY org_id
        ORDER BY denial_value_usd DESC, denied_orders DESC, regimen) AS position,
    regimen, resolved_orders, denied_orders, denial_value_usd
FROM (
    SELECT org_id, lower(trimmed_name) AS regimen, count(outcome) AS resolved_orders,
        count(*) FILTER (outcome = 'denial') AS denied_orders,
        sum(if(outcome = 'denial', price_usd, 0))::BIGINT AS denial_value_usd
    FROM order_outcomes GROUP BY ALL HAVING denied_orders > 0
)
QUALIFY position <= 10
