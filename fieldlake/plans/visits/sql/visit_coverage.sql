WITH expected AS (
    SELECT extid, min(starting_safety_status) AS starting_safety_status,
        unnest(['V1', 'V2', 'V3', 'V4', 'V5', 'V6', 'V7']) AS visit
    FROM metadata_safety
    WHERE extid IS NOT NULL
    GROUP BY extid
),
attended AS (
    SELECT DISTINCT extid, visit, max(visit) OVER (PARTITION BY extid) AS last_visit
    FROM form_safety JOIN safety_repeat_individual ON parent_key = instance_key
    WHERE regexp_full_match(visit, 'V[1-7]')
)
SELECT starting_safety_status, visit, count(*) AS registered, count(last_visit) AS seen,
    count(*) FILTER (visit = last_visit) AS last_seen_here, count(last_visit) / count(*) AS coverage
FROM expected LEFT JOIN attended USING (extid, visit)
GROUP BY starting_safety_status, visit
