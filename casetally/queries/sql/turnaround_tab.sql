WITH {views}
SELECT org_id, strftime(report_date, '%Y-%m') AS month, count(*) AS orders,
    avg(hours) AS mean_hours,
    list(hours ORDER BY hours)[(orders + 1) // 2] AS median_hours,
    list(hours ORDER BY hours)[(9 * orders + 9) // 10] AS p90_hours,
    avg(len([n FOR n IN range(1, decided_on - report_date + 1)
             IF isodow(report_date + n::INT) <= 5])) AS mean_workdays
FROM turnarounds GROUP BY 1, 2
