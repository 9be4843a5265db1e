WITH {views}
SELECT org_id, order_id, demographics_id, c.report_date, mrn, case_key, status, c.allotted
FROM cases c JOIN order_statuses USING (org_id, order_id)
