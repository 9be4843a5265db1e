-- The facts against which estimates of denials and turnaround are judged.
WITH {views}
SELECT org_id, order_id, created_at, decided_at, modality,
    decision IN ('denied', 'rejected') AS denied,
    (epoch_us(decided_at) - epoch_us(created_at)) / 3600e6 AS hours
FROM live_orders LEFT JOIN first_decisions USING (org_id, order_id)
