SELECT hhid, count(DISTINCT extid) AS members
FROM form_safety JOIN safety_repeat_individual ON parent_key = instance_key
GROUP BY hhid
