SELECT *,
    printf('%.1f%%', coalesce(100 * (resolved / nullif(anomalies + resolved, 0)), 0)) AS completion
FROM ({{anomalies.form_counts}})
WHERE anomalies IS NOT NULL
ORDER BY form_id
