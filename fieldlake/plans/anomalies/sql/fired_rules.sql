SELECT landing_id, instance_key, parent_form_id, form_id, record_key, anomalies_id, answer, wid
FROM (
    SELECT *, [a.answer FOR a IN answers IF a.question = question][1] AS answer
    FROM ({{submissions.records}}) JOIN anomaly_rules USING (form_id)
)
WHERE CASE rule_kind
    WHEN 'required' THEN coalesce(answer, '') = ''
    WHEN 'choice' THEN answer <> '' AND NOT coalesce(list_contains(allowed, answer), false)
    WHEN 'range' THEN answer <> '' AND (
        NOT regexp_full_match(answer, '-?[0-9]+(\.[0-9]+)?')
        OR try_cast(answer AS DOUBLE) < low OR try_cast(answer AS DOUBLE) > high)
END
