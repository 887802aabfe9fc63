WITH anomalies AS (
    SELECT anomalies_id, resolution_id, min(detected_at) AS found_at
    FROM anomalies_detection
    WHERE resolution_id IS NOT NULL AND anomalies_id IS NOT NULL AND detected_at IS NOT NULL
    GROUP BY ALL
),
waits AS (
    SELECT anomalies_id, (epoch_us((
        SELECT min(resolved_at) FROM anomalies_resolution AS r
        WHERE r.resolution_id = anomalies.resolution_id AND resolved_at >= found_at
    )) - epoch_us(found_at)) / 3600e6 AS hours
    FROM anomalies
)
SELECT anomalies_id, count(*) AS anomalies, count(hours) AS resolved, avg(hours) AS mean_hours,
    list(hours ORDER BY hours NULLS LAST)[(count(hours) + 1) // 2] AS median_hours,
    list(hours ORDER BY hours NULLS LAST)[(count(hours) * 9 + 9) // 10] AS p90_hours
FROM waits
GROUP BY anomalies_id
