WITH workers AS (
    SELECT wid, count(DISTINCT instance_key) AS visits,
        count(DISTINCT instance_key) FILTER (resolution_id IS NOT NULL) AS flagged_visits,
        count(DISTINCT resolution_id) AS anomalies,
        count(DISTINCT resolution_id) FILTER (r.resolution_id IS NULL) AS open_anomalies
    FROM form_safety
    LEFT JOIN anomalies_detection USING (instance_key)
    LEFT JOIN (SELECT DISTINCT resolution_id FROM anomalies_resolution) AS r USING (resolution_id)
    WHERE wid IS NOT NULL
    GROUP BY wid
)
SELECT *, flagged_visits / visits AS flagged_share,
    flagged_visits / visits / nullif(sum(flagged_visits) OVER () / sum(visits) OVER (), 0)
        AS relative_rate
FROM workers
