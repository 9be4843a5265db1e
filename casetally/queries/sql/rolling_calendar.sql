WITH {views}
SELECT request_id, org_id, report_date, count(order_id) AS orders
FROM request_dates LEFT JOIN live_orders USING (org_id, report_date)
WHERE mode = 'rolling' GROUP BY ALL
