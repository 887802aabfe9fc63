WITH changes AS (FROM ({{submissions.current_versions}}) WHERE form_id = 'safety')
SELECT instance_key, 'kept' AS merge_action, hhid, wid, todays_date, visit, start_time
FROM form_safety ANTI JOIN changes USING (instance_key)
UNION ALL
SELECT instance_key, if(form_safety.instance_key IS NULL, 'inserted', 'updated'),
    changes.hhid, changes.wid, valid_date,
    [a.answer FOR a IN answers IF a.question = 'visit'][1], start_time
FROM changes LEFT JOIN form_safety USING (instance_key)
