WITH {views}
SELECT org_id, order_id, report_date FROM live_orders JOIN period_days USING (report_date)
