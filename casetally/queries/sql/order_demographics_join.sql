WITH {views}
SELECT org_id, order_id, demographics_id, patient_id, chart_mrn, mrn FROM dated_cases
