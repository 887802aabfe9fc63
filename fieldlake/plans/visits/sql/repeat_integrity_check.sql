WITH people AS (SELECT DISTINCT parent_key, repeat_no, extid FROM safety_repeat_individual)
SELECT parent_key, repeat_no, 'no_parent' AS problem, extid
FROM people ANTI JOIN form_safety ON parent_key = instance_key
UNION ALL
SELECT parent_key, repeat_no, 'extid_missing', extid
FROM people WHERE coalesce(extid, '') = ''
UNION ALL
SELECT parent_key, repeat_no, 'not_registered', extid
FROM people ANTI JOIN metadata_safety USING (extid) WHERE extid <> ''
UNION ALL
SELECT parent_key, repeat_no, 'listed_twice', extid
FROM people WHERE extid <> ''
QUALIFY repeat_no > min(repeat_no) OVER (PARTITION BY parent_key, extid)
UNION ALL
SELECT instance_key, NULL, 'no_individuals', NULL
FROM form_safety ANTI JOIN people ON parent_key = instance_key
