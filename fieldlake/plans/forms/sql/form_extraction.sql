WITH records AS (
    FROM ({{submissions.records}})
    WHERE landing_id IN (SELECT landing_id FROM ({{submissions.current_versions}}))
),
fixed AS (
    SELECT form_id AS dataset,
        unnest(if(repeat_no = 0,
            ['key', 'todays_date', 'hhid', 'wid'], ['key', 'parent_key', 'extid'])) AS column_name,
        unnest(if(repeat_no = 0, [1, 2, 3, 4], [1, 2, 3])) AS fixed_no,
        unnest(if(repeat_no = 0,
            [record_key, todays_date, hhid, wid], [record_key, instance_key, extid])) AS value
    FROM records
),
answered AS (
    SELECT dataset, entry.question AS column_name, NULL AS fixed_no, entry.answer AS value
    FROM (
        SELECT form_id AS dataset, record_key, unnest(answers) AS entry,
            generate_subscripts(answers, 1) AS n
        FROM records
    )
    WHERE entry.question <> ''
    QUALIFY row_number() OVER (PARTITION BY dataset, record_key, entry.question ORDER BY n) = 1
),
cells AS (FROM fixed UNION ALL FROM answered ANTI JOIN fixed USING (dataset, column_name))
SELECT dataset, column_name,
    row_number() OVER (PARTITION BY dataset ORDER BY fixed_no NULLS LAST, column_name)::INTEGER
        AS column_no,
    (SELECT count(*) FROM records WHERE form_id = dataset) AS records,
    count(*) FILTER (value <> '') AS filled,
    coalesce(sum(length(value)), 0)::BIGINT AS total_chars
FROM cells
GROUP BY dataset, column_name, fixed_no
