WITH staff AS (
    SELECT translate(trim(wid, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    FROM ext_workers
    WHERE wid IS NOT NULL
),
checked AS (
    SELECT instance_key, form_id, concat_ws(',',
        CASE
            WHEN coalesce(todays_date, '') IN ('', 'NA') THEN 'date_missing'
            WHEN valid_date IS NULL THEN 'date_unreadable'
            WHEN valid_date > submitted_at::DATE THEN 'date_future'
        END,
        if(coalesce(hhid, '') = '', 'hhid_missing', NULL),
        if(translate(trim(wid, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            IN (FROM staff), NULL, 'worker_unknown'),
        if(list_unique([a.question FOR a IN answers]) < list_count([a.question FOR a IN answers]),
            'question_repeated', NULL)
    ) AS reasons
    FROM ({{submissions.current_versions}})
)
SELECT instance_key, form_id, reasons = '' AS accepted, reasons
FROM checked
