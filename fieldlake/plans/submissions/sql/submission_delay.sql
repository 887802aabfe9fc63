SELECT form_id, date_trunc('week', submitted_at)::DATE AS week_start, count(*) AS submission_count,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_days,
    count(*) FILTER (delay >= 7) AS too_late, count(*) FILTER (delay < 0) AS future_dated
FROM (
    SELECT *, (submitted_at::DATE - valid_date)::INTEGER AS delay
    FROM ({{submissions.current_versions}})
)
WHERE delay IS NOT NULL
GROUP BY 1, 2
