WITH {views}
SELECT org_id, report_date, authorized_count, denial_count, first_pass_approval_rate_pct
FROM period_counts
