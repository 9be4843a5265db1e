WITH {views},
totals AS (
    SELECT CASE grouping(org_id, month) WHEN 0 THEN 'month' WHEN 1 THEN 'tenant' ELSE 'all' END
            AS level,
        org_id, month, count(*) AS days, coalesce(sum(COLUMNS('_added|_count|_usd')), 0)::BIGINT
    FROM (SELECT *, strftime(report_date, '%Y-%m') AS month FROM period_rows)
    GROUP BY ROLLUP (org_id, month)
)
SELECT level, org_id, month, days, cases_added, unique_cases_added, authorized_count, denial_count,
    coalesce(round(authorized_count / nullif(authorized_count + denial_count, 0) * 100, 1), 0)
        AS first_pass_approval_rate_pct,
    denial_value_usd, total_scans_value_usd
FROM totals
