SELECT extid, run_date::DATE AS run_date, max(safety_icf_status) AS safety_icf_status,
    max(efficacy_icf_status) AS efficacy_icf_status, max(efficacy_status) AS efficacy_status,
    max(most_recent_visit) AS most_recent_visit
FROM icf_hist
WHERE extid IS NOT NULL
GROUP BY ALL
