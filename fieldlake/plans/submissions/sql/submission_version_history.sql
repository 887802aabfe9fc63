WITH compared AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER landings AS starts
    FROM (
        SELECT *, struct_pack(form_id, todays_date, hhid, wid, answers, individuals) AS content
        FROM submissions
    )
    WINDOW landings AS (PARTITION BY instance_key ORDER BY landing_id)
),
numbered AS (
    SELECT *,
        sum(starts::INTEGER) OVER (PARTITION BY instance_key ORDER BY landing_id)::INTEGER
            AS version_no
    FROM compared
)
SELECT instance_key, version_no, min(landing_id) AS landing_id,
    arg_min(form_id, landing_id) AS form_id, arg_min(landed_at, landing_id) AS valid_from,
    lead(arg_min(landed_at, landing_id)) OVER (PARTITION BY instance_key ORDER BY version_no)
        AS valid_to,
    count(*) AS landings
FROM numbered
GROUP BY instance_key, version_no
