WITH history AS (
    SELECT *, string_split(execution_arn, ':')[-4] AS site FROM ({{runs.named_events}})
),
runs AS (
    SELECT execution_arn, site, machine,
        min(ts) FILTER (event_type = 'ExecutionStarted') AS started_at,
        max(ts) FILTER (is_end) AS ended_at
    FROM history
    WHERE site IS NOT NULL
    GROUP BY ALL
),
downstream AS (
    SELECT *,
        (
            SELECT max(ts) FROM history AS e
            WHERE e.site = runs.site AND e.machine = 'FormBatch'
                AND event_type = 'ExecutionSucceeded' AND ts <= started_at
        ) AS data_as_of,
        (
            SELECT count(*) FROM runs AS e
            WHERE e.site = runs.site AND e.machine = 'FormBatch'
                AND e.started_at < runs.ended_at AND e.ended_at > runs.started_at
        ) AS overlapping
    FROM runs
    WHERE started_at IS NOT NULL
        AND machine IN ('Reporting', 'Metadata', 'Analysis', 'AnomalySheets', 'DailyUpdates')
)
SELECT execution_arn, site, machine, started_at, data_as_of,
    coalesce(data_as_of < started_at - INTERVAL 12 HOUR, true) AS stale,
    if(ended_at IS NULL, NULL, overlapping) AS overlapping_extractions
FROM downstream
