WITH {views}
SELECT org_id, order_id, status FROM order_statuses
