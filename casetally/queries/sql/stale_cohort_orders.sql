WITH {views}
SELECT * FROM (
    SELECT org_id, order_id, report_date, frozen_at,
        (SELECT coalesce(arg_max(if(deleted, '', s.status), version_no), '') FROM status_versions s
         WHERE s.org_id = o.org_id AND s.order_id = o.order_id AND s.ingested_at <= frozen_at)
            AS frozen_status,
        status AS current_status
    FROM (SELECT *, timezone('Asia/Kolkata', report_date + 29 + INTERVAL 11 HOUR) AS frozen_at
          FROM order_statuses WHERE isodow(report_date) <= 5) o
) WHERE frozen_status <> current_status
