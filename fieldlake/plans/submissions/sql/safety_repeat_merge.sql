WITH changed AS (
    SELECT instance_key AS parent_key
    FROM ({{submissions.current_versions}})
    WHERE form_id = 'safety'
)
SELECT DISTINCT parent_key, repeat_no, extid, safety_status, 'loaded' AS origin
FROM safety_repeat_individual ANTI JOIN changed USING (parent_key)
UNION ALL
SELECT parent_key, repeat_no, extid, safety_status, 'submission'
FROM ({{submissions.split_repeats}}) SEMI JOIN changed USING (parent_key)
