WITH hits AS (
    SELECT instance_key, anomalies_id, count(*) OVER (PARTITION BY anomalies_id) AS submissions
    FROM anomalies_detection
    WHERE instance_key IS NOT NULL AND anomalies_id IS NOT NULL
    GROUP BY instance_key, anomalies_id
)
SELECT a.anomalies_id AS anomaly_a, b.anomalies_id AS anomaly_b, count(*) AS together,
    a.submissions AS with_a, b.submissions AS with_b,
    count(*) * (SELECT count(DISTINCT instance_key) FROM hits) / (a.submissions * b.submissions)
        AS lift
FROM hits AS a JOIN hits AS b USING (instance_key)
WHERE a.anomalies_id < b.anomalies_id
GROUP BY 1, 2, 4, 5
