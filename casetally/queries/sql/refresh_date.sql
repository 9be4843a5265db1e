WITH {views},
fresh AS (SELECT * FROM weekday_rows WHERE report_date = '2026-07-03')
SELECT * FROM fresh
UNION ALL SELECT * FROM imported_rows ANTI JOIN fresh USING (org_id, report_date)
