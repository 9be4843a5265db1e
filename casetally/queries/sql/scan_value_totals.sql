WITH {views}
SELECT org_id, strftime(report_date, '%Y-%m') AS month, modality, count(*) AS orders,
    sum(if(outcome = 'auth', price_usd, 0))::BIGINT AS auth_value_usd,
    sum(if(outcome = 'nar', price_usd, 0))::BIGINT AS nar_value_usd,
    sum(if(outcome = 'denial', price_usd, 0))::BIGINT AS denial_value_usd,
    sum(if(outcome IS NULL, price_usd, 0))::BIGINT AS unresolved_value_usd,
    auth_value_usd + nar_value_usd + denial_value_usd AS total_scans_value_usd
FROM order_outcomes WHERE report_date IS NOT NULL GROUP BY 1, 2, 3
