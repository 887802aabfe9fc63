WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY extid ORDER BY run_date)
        - row_number() OVER (
            PARTITION BY extid, safety_icf_status, efficacy_icf_status ORDER BY run_date
        ) AS island
    FROM ({{consent.nightly_values}})
)
SELECT extid, min(run_date) AS valid_from,
    lead(min(run_date)) OVER (PARTITION BY extid ORDER BY min(run_date)) AS valid_to,
    safety_icf_status, efficacy_icf_status, count(*) AS nights
FROM islands
GROUP BY extid, safety_icf_status, efficacy_icf_status, island
