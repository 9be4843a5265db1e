WITH RECURSIVE links AS (
    WITH {views}
    SELECT DISTINCT org_id, unnest([patient_id, chart_mrn]) AS mrn,
        unnest([chart_mrn, patient_id]) AS other
    FROM cases
    WHERE patient_id <> chart_mrn AND trim(patient_id, '0') <> '' AND trim(chart_mrn, '0') <> ''
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.org_id, r.mrn, l.other
    FROM reached r JOIN links l ON l.org_id = r.org_id AND l.mrn = r.other
)
SELECT org_id, mrn, min(other) AS identity_mrn, count(*) AS cluster_size FROM reached GROUP BY ALL
