SELECT landing_id, instance_key, todays_date, hhid, wid, form_id AS parent_form_id, form_id,
    0 AS repeat_no, instance_key AS record_key, NULL AS extid, answers
FROM submissions
UNION ALL
SELECT landing_id, instance_key, todays_date, hhid, wid, form_id, form_id || '-repeat_individual',
    n, instance_key || '/individual[' || n || ']', person.extid, person.answers
FROM (
    SELECT *, unnest(individuals) AS person, generate_subscripts(individuals, 1)::INTEGER AS n
    FROM submissions
)
