WITH {views}
SELECT s.org_id, s.order_id, s.changed_at AS denied_at, count(DISTINCT c.id) AS other_comments
FROM status_versions s
LEFT JOIN comment_versions c ON c.org_id = s.org_id AND c.order_id = s.order_id AND NOT c.deleted
    AND abs(c.source_timestamp - s.source_timestamp) <= 86400000
WHERE NOT s.deleted AND s.status IN ('denied', 'rejected')
    AND s.changed_at <= TIMESTAMPTZ '2026-07-05 05:30:00+00'
GROUP BY ALL HAVING count(*) FILTER (c.kind = 'denial') = 0
