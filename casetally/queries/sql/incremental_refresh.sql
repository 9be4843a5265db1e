WITH earlier AS (
    WITH horizon AS (SELECT TIMESTAMPTZ '2026-07-03 05:30:00+00' AS arrived_by), {views_at_horizon}
    SELECT * FROM period_rows
),
changed AS ((WITH {views} SELECT * FROM period_rows) EXCEPT SELECT * FROM earlier)
SELECT * FROM changed
UNION ALL
SELECT * REPLACE (TIMESTAMPTZ '2026-07-03 05:30:00+00' AS last_updated)
FROM earlier ANTI JOIN changed USING (org_id, report_date)
