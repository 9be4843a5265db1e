WITH {views}
SELECT d.org_id, d.order_id, decided_at AS denied_at, n.order_id AS next_order_id,
    n.created_at AS next_created_at, n.status AS next_status
FROM (SELECT * FROM live_orders JOIN first_decisions USING (org_id, order_id)) d
LEFT JOIN order_statuses n ON n.org_id = d.org_id AND n.order_id <> d.order_id
    AND n.patient_id = d.patient_id AND n.regimen_name = d.regimen_name
    AND n.created_at > decided_at AND n.created_at <= decided_at + INTERVAL 720 HOUR
WHERE decision IN ('denied', 'rejected')
QUALIFY row_number() OVER (PARTITION BY d.org_id, d.order_id ORDER BY n.created_at, n.order_id) = 1
