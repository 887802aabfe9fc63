SELECT anomalies_id, form_id, question, rule_kind, coalesce(records, 0) AS checked,
    coalesce(findings, 0) AS fired, fired / nullif(checked, 0) AS hit_rate
FROM anomaly_rules
LEFT JOIN (
    SELECT form_id, count(*) AS records
    FROM ({{submissions.records}})
    WHERE landing_id IN (SELECT landing_id FROM ({{submissions.current_versions}}))
    GROUP BY 1
) USING (form_id)
LEFT JOIN (
    SELECT anomalies_id, count(*) AS findings FROM ({{anomalies.anomaly_detection}}) GROUP BY 1
) USING (anomalies_id)
