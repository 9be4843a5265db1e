WITH {views}
SELECT org_id, report_date, allotted_cases, cases_added, allotted_cases_pct FROM period_counts
