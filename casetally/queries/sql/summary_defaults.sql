WITH {views}
SELECT d.* REPLACE (coalesce(d.allotted_cases_pct, 0) AS allotted_cases_pct,
        coalesce(d.first_pass_approval_rate_pct, 0) AS first_pass_approval_rate_pct),
    coalesce(denial_value_usd, 0) AS denial_value_usd,
    coalesce(total_scans_value_usd, 0) AS total_scans_value_usd,
    TIMESTAMPTZ '2026-07-06 05:30:00+00' AS last_updated,
    strftime(report_date, '%Y-%m_summary') AS month_label
FROM every_day d LEFT JOIN day_figures USING (org_id, report_date)
