WITH horizon AS (SELECT TIMESTAMPTZ '2026-07-05 22:00:00+05:30' AS arrived_by), {views_at_horizon}
SELECT org_id, order_id, if(allotted, assignee, NULL) AS assignee, date_of_service,
    (epoch_us(arrived_by) - epoch_us(created_at)) // 3600000000 AS hours_waiting
FROM order_statuses ANTI JOIN live_comments USING (org_id, order_id), horizon
WHERE created_at <= arrived_by AND status IN ('', 'new')
