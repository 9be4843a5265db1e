WITH {views},
windows AS (
    SELECT org_id, report_date,
        sum(if(age < 7, cases_added, 0))::BIGINT AS cases_7d,
        cases_7d - sum(if(age BETWEEN 7 AND 13, cases_added, 0))::BIGINT AS cases_change_7d,
        sum(authorized_count)::BIGINT AS authorized_30d,
        sum(denial_count)::BIGINT AS denials_30d,
        authorized_30d / nullif(authorized_30d + denials_30d, 0) AS first_pass_30d
    FROM (SELECT e.* REPLACE (d.report_date AS report_date), d.report_date - e.report_date AS age
          FROM tenant_days d JOIN every_day e USING (org_id))
    WHERE age BETWEEN 0 AND 29 GROUP BY org_id, report_date
)
SELECT *, if(first_pass_30d IS NULL, NULL, (
    SELECT 1 + count(*) FROM windows o
    WHERE o.report_date = w.report_date AND o.first_pass_30d > w.first_pass_30d)) AS tenant_rank
FROM windows w
