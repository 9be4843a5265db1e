WITH {views}
SELECT org_id, report_date, authorized_count, nar_count, auth_pending_count, denial_count
FROM period_counts
