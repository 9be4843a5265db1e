WITH {views},
recent AS (
    SELECT org_id, d.report_date, d.orders, median(e.orders)::DOUBLE AS baseline,
        mad(e.orders::DOUBLE) AS spread
    FROM daily_intake d JOIN daily_intake e USING (org_id)
    WHERE d.report_date BETWEEN '2026-03-30' AND '2026-07-03' AND isodow(d.report_date) <= 5
        AND d.report_date - e.report_date BETWEEN 1 AND 28 AND isodow(e.report_date) <= 5
    GROUP BY ALL
)
SELECT *, CASE WHEN abs(orders - baseline) <= greatest(5, 5 * spread) THEN 'normal'
    WHEN orders > baseline THEN 'spike' ELSE 'drop' END AS flag
FROM recent
