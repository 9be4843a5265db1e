WITH {views}
SELECT org_id, month_label,
    1 + row_number() OVER (PARTITION BY org_id, month_label ORDER BY p.report_date) AS row_no,
    COLUMNS(* EXCLUDE (org_id, last_updated, month_label))::TEXT,
    '2026-07-06T05:30:00.000Z' AS last_updated
FROM period_rows p
UNION ALL
SELECT DISTINCT org_id, month_label, 1, 'Report Date', 'Cases Added', 'Unique Cases Added',
    'Allotted Cases %', 'Non-Allotted MRNs', 'Authorized', 'NAR', 'Auth Pending', 'Denials',
    'First Pass Approval %', 'Denial Value ($)', 'Total Scan Value ($)', 'Last Updated'
FROM period_rows
