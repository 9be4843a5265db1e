WITH {views}
SELECT org_id, report_date, non_allotted_mrns FROM period_counts
