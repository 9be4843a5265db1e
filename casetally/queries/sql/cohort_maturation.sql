WITH {views}
SELECT org_id, date_trunc('week', report_date)::DATE AS week, age_days, count(*) AS eligible,
    count(*) FILTER (decided_on <= report_date + age_days) AS decided,
    decided / eligible AS decided_share
FROM live_orders LEFT JOIN first_decisions USING (org_id, order_id),
    unnest([0, 1, 3, 7, 14, 29, 60]) ages(age_days)
WHERE report_date + age_days <= '2026-07-05' GROUP BY 1, 2, 3
