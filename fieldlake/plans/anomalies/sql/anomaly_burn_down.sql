WITH opened AS (
    SELECT resolution_id, min(form_id) AS form_id, min(detected_at)::DATE AS opens
    FROM anomalies_detection
    WHERE resolution_id IS NOT NULL AND form_id IS NOT NULL AND detected_at IS NOT NULL
    GROUP BY resolution_id
),
anomalies AS (
    SELECT *, (
        SELECT min(greatest(resolved_at::DATE, opens)) FROM anomalies_resolution AS r
        WHERE r.resolution_id = opened.resolution_id AND resolved_at IS NOT NULL
    ) AS closes
    FROM opened
    WHERE form_id NOT IN ('v0demography', 'v0demography-repeat_individual')
),
days AS (SELECT DISTINCT form_id, unnest([opens, closes]) AS report_date FROM anomalies)
SELECT form_id, report_date, count(*) FILTER (opens = report_date) AS opened,
    count(*) FILTER (closes = report_date) AS closed,
    count(*) FILTER (opens <= report_date) - count(*) FILTER (closes <= report_date) AS still_open
FROM days JOIN anomalies USING (form_id)
WHERE report_date IS NOT NULL
GROUP BY form_id, report_date
