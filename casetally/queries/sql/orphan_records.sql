WITH {views}
SELECT log_name, org_id, record_id, order_id, CASE
    WHEN order_id IS NULL THEN 'no_order_id'
    WHEN EXISTS (SELECT 1 FROM order_log o WHERE o.order_id = r.order_id AND o.org_id = r.org_id)
        THEN 'order_deleted'
    WHEN order_id IN (SELECT order_id FROM order_log) THEN 'other_tenant'
    ELSE 'order_unknown' END AS reason
FROM all_versions r ANTI JOIN live_orders USING (org_id, order_id)
WHERE log_name <> 'order_log' AND newest AND NOT deleted
