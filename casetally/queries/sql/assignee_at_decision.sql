WITH {views}
SELECT org_id, order_id, decision, decided_at,
    (SELECT arg_max_null(if(v.deleted, NULL, v.assignee), v.version_no) FROM order_versions v
     WHERE v.org_id = o.org_id AND v.order_id = o.order_id
         AND v.source_timestamp <= epoch_ms(decided_at)) AS assignee_then,
    assignee AS assignee_now
FROM live_orders o JOIN first_decisions USING (org_id, order_id)
