SELECT run_date, metric, n AS aged_rows, ages[(n * 50 + 99) // 100] AS p50_age,
    ages[(n * 90 + 99) // 100] AS p90_age, ages[(n * 99 + 99) // 100] AS p99_age
FROM (
    SELECT run_date, metric, count(*) AS n, list(age ORDER BY age) AS ages
    FROM ({{consent.icf_monitoring}})
    WHERE age IS NOT NULL
    GROUP BY ALL
)
