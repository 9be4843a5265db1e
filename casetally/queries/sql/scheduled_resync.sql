WITH runs AS (
    (WITH horizon AS (SELECT TIMESTAMPTZ '2026-07-01 05:30:00+00' AS arrived_by), {views_at_horizon}
     SELECT *, DATE '2026-07-01' AS run_date FROM weekday_rows, horizon)
    UNION ALL
    (WITH horizon AS (SELECT TIMESTAMPTZ '2026-07-02 05:30:00+00' AS arrived_by), {views_at_horizon}
     SELECT *, DATE '2026-07-02' AS run_date FROM weekday_rows, horizon)
    UNION ALL
    (WITH horizon AS (SELECT TIMESTAMPTZ '2026-07-03 05:30:00+00' AS arrived_by), {views_at_horizon}
     SELECT *, DATE '2026-07-03' AS run_date FROM weekday_rows, horizon)
)
SELECT * EXCLUDE (arrived_by, run_date) REPLACE (arrived_by AS last_updated)
FROM runs WHERE run_date - report_date BETWEEN 0 AND 29
QUALIFY run_date = max(run_date) OVER (PARTITION BY org_id, report_date)
