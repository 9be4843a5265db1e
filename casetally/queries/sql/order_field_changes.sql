WITH {views},
fields AS (
    SELECT org_id, order_id, edit_no,
        unnest(['patient_id', 'regimen_name', 'assigned_to_name', 'date_of_service', 'report_date'])
            AS field,
        unnest([patient_id, regimen_name, assigned_to_name, date_of_service::TEXT,
            report_date::TEXT]) AS content
    FROM (SELECT *, row_number() OVER (PARTITION BY org_id, order_id ORDER BY version_no) AS edit_no
          FROM order_versions WHERE NOT deleted)
)
SELECT org_id, order_id, later.edit_no AS version_no, field,
    earlier.content AS old_value, later.content AS new_value
FROM fields earlier JOIN fields later USING (org_id, order_id, field)
WHERE later.edit_no = earlier.edit_no + 1 AND earlier.content IS DISTINCT FROM later.content
