WITH {views}
SELECT month_label, count(*) AS stored_rows, sum(cases_added)::BIGINT AS cases_added
FROM period_rows GROUP BY ALL
