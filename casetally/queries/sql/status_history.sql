WITH {views}
SELECT org_id, order_id,
    row_number() OVER (PARTITION BY org_id, order_id ORDER BY last_step) AS stay_no,
    status, valid_from, valid_to, versions
FROM stays
