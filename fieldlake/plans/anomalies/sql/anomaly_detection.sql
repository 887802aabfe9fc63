SELECT form_id, record_key, anomalies_id, answer, wid AS anomalies_reports_to_wid,
    sha256(to_json(struct_pack(form_id, record_key, anomalies_id))::VARCHAR) AS resolution_id
FROM ({{anomalies.fired_rules}})
WHERE landing_id IN (SELECT landing_id FROM ({{submissions.current_versions}}))
