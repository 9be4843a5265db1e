WITH {views}
SELECT org_id, order_id, demographics_id, report_date, last_seen_date, is_unique FROM dated_cases
