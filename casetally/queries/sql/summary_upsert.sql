WITH {views}
SELECT * FROM period_rows
UNION ALL SELECT * FROM imported_rows ANTI JOIN period_rows USING (org_id, report_date)
