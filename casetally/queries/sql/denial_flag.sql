WITH {views}
SELECT org_id, order_id, report_date, status, status IN ('denied', 'rejected') AS by_status,
    denial_comments, status NOT IN ('authorized', 'no_auth_required') AS valued_as_denial
FROM order_outcomes WHERE is_denial
