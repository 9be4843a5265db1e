WITH {views},
compared AS (
    SELECT org_id, report_date,
        (s.cases_added <> f.cases_added)::INT
            + (s.unique_cases_added <> f.unique_cases_added)::INT
            + (s.authorized_count <> f.authorized_count)::INT
            + (s.nar_count <> f.nar_count)::INT
            + (s.auth_pending_count <> f.auth_pending_count)::INT
            + (s.denial_count <> f.denial_count)::INT
            + (s.denial_value_usd <> f.denial_value_usd)::INT
            + (s.total_scans_value_usd <> f.total_scans_value_usd)::INT AS differing_figures,
        s.cases_added AS stored_cases, f.cases_added AS fresh_cases,
        s.total_scans_value_usd AS stored_value_usd, f.total_scans_value_usd AS fresh_value_usd
    FROM (SELECT * FROM imported_rows SEMI JOIN period_days USING (report_date)) s
    FULL JOIN (SELECT * FROM period_rows SEMI JOIN sheet_rows USING (org_id)) f
        USING (org_id, report_date)
)
SELECT org_id, report_date,
    CASE WHEN stored_cases IS NULL THEN 'missing' WHEN fresh_cases IS NULL THEN 'leftover'
        WHEN differing_figures > 0 THEN 'outdated' ELSE 'current' END AS state,
    * EXCLUDE (org_id, report_date)
FROM compared
