WITH {views}
SELECT org_id, report_date, cases_added, unique_cases_added, allotted_cases FROM period_counts
