WITH {views}
SELECT org_id, order_id, status, denial_comments, outcome
FROM order_outcomes WHERE outcome IS NOT NULL AND report_date IS NOT NULL
