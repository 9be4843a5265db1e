WITH {views}
SELECT DISTINCT org_id, report_date, strftime(report_date, '%Y-%m_summary') AS month_label
FROM live_orders WHERE report_date IS NOT NULL
