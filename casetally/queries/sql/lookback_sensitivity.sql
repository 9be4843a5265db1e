WITH {views}
SELECT org_id, lookback_days, count(*) AS cases,
    count(*) FILTER (last_seen_date IS NULL OR report_date - last_seen_date > lookback_days)
        AS unique_cases,
    unique_cases / count(*) AS unique_share
FROM dated_cases, unnest([0, 7, 14, 30, 60, 90]) lookbacks(lookback_days) GROUP BY 1, 2
