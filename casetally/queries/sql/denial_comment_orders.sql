WITH {views}
SELECT org_id, order_id, denial_comments
FROM order_outcomes WHERE denial_comments > 0 AND report_date IS NOT NULL
