SELECT form_id, anomalies, resolved
FROM (
    SELECT form_id, count(DISTINCT nullif(resolution_id, '')) AS anomalies
    FROM anomalies_detection
    GROUP BY form_id
)
FULL JOIN (
    SELECT form_id, count(DISTINCT nullif(resolution_id, '')) AS resolved
    FROM anomalies_resolution
    GROUP BY form_id
) USING (form_id)
WHERE form_id NOT IN ('', 'v0demography', 'v0demography-repeat_individual')
