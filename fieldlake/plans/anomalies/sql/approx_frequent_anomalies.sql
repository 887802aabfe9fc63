SELECT anomalies_reports_to_wid, anomalies_id, count(*) AS reports
FROM anomalies_detection
WHERE anomalies_reports_to_wid IS NOT NULL AND anomalies_id IS NOT NULL
GROUP BY 1, 2
QUALIFY count(*) >= 0.0015::DOUBLE * sum(count(*)) OVER ()
