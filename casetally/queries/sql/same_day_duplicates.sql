WITH {views}
SELECT org_id, report_date, case_key, count(*) AS orders,
    first(order_id ORDER BY created_at, order_id) AS kept_order_id,
    list_sum(list(price_usd ORDER BY created_at, order_id)[2:])::BIGINT AS surplus_value_usd
FROM (SELECT DISTINCT org_id, report_date, case_key, order_id, created_at, price_usd FROM cases)
WHERE report_date IS NOT NULL AND case_key IS NOT NULL GROUP BY ALL HAVING orders >= 2
