WITH {views}
SELECT * FROM (
    SELECT org_id, patient_id AS mrn, count(*) AS orders,
        (sum(count(*)) OVER (PARTITION BY org_id))::BIGINT AS tenant_orders
    FROM live_orders WHERE patient_id IS NOT NULL GROUP BY org_id, patient_id
) WHERE orders >= 5 AND orders * 100 >= tenant_orders
