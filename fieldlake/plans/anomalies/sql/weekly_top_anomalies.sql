WITH placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY week_start ORDER BY anomalies DESC, anomalies_id)::INTEGER
            AS place
    FROM (
        SELECT date_trunc('week', detected_at)::DATE AS week_start, anomalies_id,
            count(DISTINCT resolution_id) AS anomalies
        FROM anomalies_detection
        WHERE resolution_id IS NOT NULL AND anomalies_id IS NOT NULL AND detected_at IS NOT NULL
        GROUP BY ALL
    )
)
SELECT placed.week_start, placed.place, placed.anomalies_id, placed.anomalies,
    coalesce(earlier.anomalies, 0) AS previous_anomalies, earlier.place AS previous_place
FROM placed
LEFT JOIN placed AS earlier
    ON earlier.anomalies_id = placed.anomalies_id AND earlier.week_start = placed.week_start - 7
WHERE placed.place <= 10
