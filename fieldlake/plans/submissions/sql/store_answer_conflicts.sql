WITH versions AS ({{submissions.store_versions}}),
asked AS (
    SELECT instance_key, n.form_id, o.answers AS old_answers, n.answers AS new_answers,
        unnest(list_distinct([a.question FOR a IN list_concat(o.answers, n.answers)])) AS question,
        CASE
            WHEN o.updated_at IS NOT DISTINCT FROM n.updated_at THEN 'tie'
            WHEN o.updated_at > coalesce(n.updated_at, '-infinity') THEN 'old'
            ELSE 'new'
        END AS later_store
    FROM versions AS o JOIN versions AS n USING (instance_key)
    WHERE o.store_name = 'old' AND n.store_name = 'new'
)
SELECT instance_key, question, form_id,
    [a.answer FOR a IN old_answers IF a.question = question][1] AS old_answer,
    [a.answer FOR a IN new_answers IF a.question = question][1] AS new_answer,
    later_store
FROM asked
WHERE old_answer IS DISTINCT FROM new_answer
