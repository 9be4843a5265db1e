WITH {views}
SELECT org_id, order_id, report_date, regimen_name, assignee, status FROM order_statuses
