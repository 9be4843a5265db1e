WITH {views},
placed AS (
    SELECT *,
        (SELECT min(row_no) FROM sheet_dates s WHERE s.org_id = d.org_id AND s.tab_name = d.tab_name
            AND s.report_date = d.report_date AND row_no > 1) AS found,
        (SELECT max(row_no) FROM sheet_rows s WHERE s.org_id = d.org_id AND s.tab_name = d.tab_name)
            AS highest
    FROM (SELECT org_id, report_date, strftime(report_date, '%Y-%m_summary') AS tab_name
          FROM daily_intake WHERE orders > 0 AND isodow(report_date) <= 5) d
)
SELECT org_id, report_date, tab_name, if(found IS NULL, 'append', 'update') AS action,
    coalesce(found, coalesce(highest, 1)
        + row_number() OVER (PARTITION BY org_id, tab_name, found ORDER BY report_date)) AS row_no,
    highest IS NULL AS new_tab
FROM placed
