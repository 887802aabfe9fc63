SELECT run_date::DATE AS run_date, extid, most_recent_visit, starting_safety_status
FROM icf_hist
WHERE run_date IN ('2023-11-05', '2023-11-06')
