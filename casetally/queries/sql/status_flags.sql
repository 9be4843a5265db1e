WITH {views}
SELECT org_id, order_id, status, status = 'authorized' AS is_authorized,
    status = 'no_auth_required' AS is_nar, status = 'pending' AS is_pending,
    status IN ('denied', 'rejected') AS is_denied
FROM order_statuses
