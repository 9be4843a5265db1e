WITH {views}
SELECT org_id, order_id, created_at, report_date FROM live_orders
