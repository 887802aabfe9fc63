SELECT resolution_id, min(form_id) AS form_id, min(anomalies_id) AS anomalies_id,
    min(anomalies_reports_to_wid) AS anomalies_reports_to_wid, min(instance_key) AS instance_key,
    min(detected_at) AS first_detected_at, count(DISTINCT detected_at) AS times_reported
FROM anomalies_detection ANTI JOIN anomalies_resolution USING (resolution_id)
WHERE resolution_id IS NOT NULL
GROUP BY resolution_id
