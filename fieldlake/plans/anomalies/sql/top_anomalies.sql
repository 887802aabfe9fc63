SELECT anomalies_id, count(DISTINCT nullif(resolution_id, '')) AS anomalies
FROM anomalies_detection
WHERE anomalies_id <> ''
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 10
