WITH {views}
SELECT org_id, order_id, report_date, report_date >= '2026-03-01' AS reported
FROM live_orders WHERE report_date BETWEEN DATE '2026-03-01' - 30 AND '2026-07-06'
