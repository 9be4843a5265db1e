WITH {views}
SELECT org_id, order_id, demographics_id, case_key FROM dated_cases
