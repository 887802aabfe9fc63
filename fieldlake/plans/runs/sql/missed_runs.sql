WITH schedule(machine, hours) AS (
    VALUES ('FormBatch', 12), ('Reporting', 12), ('Metadata', 24), ('FormBackup', 24),
        ('AnomalySheets', 24), ('Analysis', 24), ('DailyUpdates', 24)
),
so_far AS (
    SELECT string_split(execution_arn, ':')[-4] AS site, machine, event_type, ts
    FROM ({{runs.named_events}})
    WHERE site IS NOT NULL AND ts <= TIMESTAMP '2023-11-30 21:00'
),
marks AS (
    SELECT site, machine, ts, true AS is_start FROM so_far WHERE event_type = 'ExecutionStarted'
    UNION
    SELECT site, schedule.machine, min(ts), false FROM so_far, schedule GROUP BY 1, 2
),
gaps AS (
    SELECT *, lead(ts) OVER (PARTITION BY site, machine ORDER BY ts, is_start) AS resumed_at,
        hours * 3600000000 AS period
    FROM marks JOIN schedule USING (machine)
)
SELECT site, machine, if(is_start, ts, NULL) AS last_started_at, resumed_at,
    (epoch_us(coalesce(resumed_at, TIMESTAMP '2023-11-30 21:00')) - epoch_us(ts) - period // 2)
        // period AS missed_runs
FROM gaps
WHERE missed_runs > 0
