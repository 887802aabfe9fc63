SELECT extid, count(DISTINCT parent_key) AS visits, count(DISTINCT hhid) AS households,
    min(todays_date) AS first_visit, max(todays_date) AS last_visit,
    nullif(max(gap), 0)::INTEGER AS longest_gap_days,
    last(safety_status ORDER BY todays_date, parent_key, repeat_no) AS latest_status
FROM (
    SELECT *, todays_date - lag(todays_date) OVER (PARTITION BY extid ORDER BY todays_date) AS gap
    FROM form_safety JOIN safety_repeat_individual ON parent_key = instance_key
    WHERE extid IS NOT NULL AND todays_date IS NOT NULL
)
GROUP BY extid
