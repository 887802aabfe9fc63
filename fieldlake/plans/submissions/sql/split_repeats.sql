SELECT instance_key AS parent_key, repeat_no, record_key AS repeat_key,
    replace(form_id, '-', '_') AS table_name, extid,
    if(regexp_full_match(age, '[0-9]{1,3}'), try_cast(age AS INTEGER), NULL) AS age_years,
    if(regexp_full_match(weight, '-?[0-9]+(\.[0-9]+)?'), try_cast(weight AS DOUBLE), NULL)
        AS weight_kg,
    [a.answer FOR a IN answers IF a.question = 'safety_status'][1] AS safety_status
FROM (
    SELECT *, [a.answer FOR a IN answers IF a.question = 'age_years'][1] AS age,
        [a.answer FOR a IN answers IF a.question = 'weight_kg'][1] AS weight
    FROM ({{submissions.records}})
)
WHERE repeat_no > 0 AND landing_id IN (SELECT landing_id FROM ({{submissions.current_versions}}))
