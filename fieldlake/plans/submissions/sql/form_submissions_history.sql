SELECT form_id, report_date, count(*) FILTER (valid_date = report_date) AS submissions_today,
    count(*) FILTER (valid_date BETWEEN report_date - 6 AND report_date) AS submissions_p7d,
    count(*) FILTER (valid_date <= report_date) AS submissions_to_date
FROM (
    SELECT form_id, valid_date,
        unnest(generate_series(DATE '2023-08-14', DATE '2023-11-30', INTERVAL 1 DAY))::DATE
            AS report_date
    FROM ({{submissions.current_versions}})
)
GROUP BY form_id, report_date
