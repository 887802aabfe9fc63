SELECT run_date, metric, metric_aging_group, count(*) AS metric_rows,
    count(DISTINCT extid) AS participants, avg(age) AS mean_age, max(age) AS max_age
FROM ({{consent.icf_monitoring}})
GROUP BY ALL
