SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_night
FROM (SELECT DISTINCT run_date::DATE AS run_date FROM icf_hist)
