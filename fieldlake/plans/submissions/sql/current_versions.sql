SELECT *,
    CASE WHEN length(todays_date) = 10 AND try_cast(todays_date AS DATE)::VARCHAR = todays_date
        THEN try_cast(todays_date AS DATE) END AS valid_date
FROM submissions
WHERE landing_id IN (SELECT max(landing_id) FROM submissions GROUP BY instance_key)
