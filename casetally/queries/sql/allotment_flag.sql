WITH {views}
SELECT org_id, order_id, assignee, allotted FROM live_orders
