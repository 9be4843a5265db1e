WITH {views}
SELECT org_id, report_date, orders FROM daily_intake
