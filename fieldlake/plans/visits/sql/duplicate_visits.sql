SELECT instance_key, hhid, visit, row_number() OVER entries AS entry_no,
    first_value(instance_key) OVER entries AS first_key,
    (todays_date - first_value(todays_date) OVER entries)::INTEGER AS days_apart,
    coalesce(wid = first_value(wid) OVER entries, false) AS same_worker
FROM form_safety
WHERE hhid IS NOT NULL AND visit IS NOT NULL
WINDOW entries AS (PARTITION BY hhid, visit ORDER BY start_time NULLS LAST, instance_key)
QUALIFY entry_no > 1
