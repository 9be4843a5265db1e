WITH {views},
fresh AS (SELECT * FROM weekday_rows WHERE report_date BETWEEN '2026-06-07' AND '2026-07-06')
SELECT * FROM fresh
UNION ALL SELECT * FROM imported_rows ANTI JOIN fresh USING (org_id, report_date)
