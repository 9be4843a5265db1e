WITH sides AS (
    (WITH horizon AS (SELECT TIMESTAMPTZ '2026-06-29 05:30:00+00' AS arrived_by), {views_at_horizon}
     SELECT 'old' AS side, * FROM day_figures)
    UNION ALL
    (WITH horizon AS (SELECT TIMESTAMPTZ '2026-07-06 05:30:00+00' AS arrived_by), {views_at_horizon}
     SELECT 'new' AS side, * FROM day_figures)
)
SELECT org_id, report_date, metric,
    sum(if(side = 'old', figure, 0))::BIGINT AS old_value,
    sum(if(side = 'new', figure, 0))::BIGINT AS new_value,
    new_value - old_value AS delta
FROM sides UNPIVOT (figure FOR metric IN (cases_added, unique_cases_added, authorized_count,
    nar_count, auth_pending_count, denial_count, denial_value_usd, total_scans_value_usd))
WHERE report_date < '2026-06-29'
GROUP BY org_id, report_date, metric HAVING delta <> 0
