SELECT anomalies_reports_to_wid, count(DISTINCT nullif(resolution_id, '')) AS anomalies
FROM anomalies_detection
WHERE anomalies_reports_to_wid <> ''
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 10
