WITH {views},
candidates AS (
    SELECT DISTINCT org_id, order_id, report_date,
        timezone('Asia/Kolkata', report_date + INTERVAL 35 HOUR) AS cutoff
    FROM order_versions
),
seen AS (
    SELECT org_id, report_date,
        (SELECT arg_max(if(deleted, '', status), version_no) FROM status_versions s
         WHERE s.org_id = o.org_id AND s.order_id = o.order_id AND ingested_at <= cutoff) AS status,
        EXISTS (
            SELECT 1 FROM comment_versions c
            WHERE c.org_id = o.org_id AND c.order_id = o.order_id AND c.ingested_at <= cutoff
                AND c.kind = 'denial' AND NOT c.deleted AND NOT EXISTS (
                    SELECT 1 FROM comment_versions n WHERE n.org_id = c.org_id AND n.id = c.id
                        AND n.version_no > c.version_no AND n.ingested_at <= cutoff)) AS commented
    FROM candidates o
    WHERE report_date = (
        SELECT arg_max_null(if(deleted, NULL, v.report_date), version_no) FROM order_versions v
        WHERE v.org_id = o.org_id AND v.order_id = o.order_id AND ingested_at <= cutoff)
)
SELECT org_id, report_date, count(*) AS orders,
    count(*) FILTER (status = 'authorized') AS authorized,
    count(*) FILTER (status = 'no_auth_required') AS nar,
    count(*) FILTER (status = 'pending') AS pending,
    count(*) FILTER (status IN ('denied', 'rejected') OR commented) AS denials
FROM seen GROUP BY ALL
