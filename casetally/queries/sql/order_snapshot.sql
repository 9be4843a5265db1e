WITH {views}
SELECT org_id, order_id, created_at, patient_id, regimen_name, date_of_service, assigned_to_name,
    uuid
FROM live_orders
