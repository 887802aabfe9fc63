SELECT machine, step_name, count(DISTINCT execution_arn) AS runs, count(*) AS attempts,
    count(*) FILTER (failed) AS failures,
    count(DISTINCT execution_arn) FILTER (failed AND last_result = 'TaskSucceeded')
        AS recovered_runs,
    avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM (
    SELECT *, event_type <> 'TaskSucceeded' AS failed,
        (epoch_us(ts) - epoch_us(task_started_at)) / 1e6 AS seconds,
        arg_max(event_type, seq) OVER (PARTITION BY execution_arn, step_name) AS last_result
    FROM ({{runs.named_events}})
    WHERE event_type IN ('TaskSucceeded', 'TaskFailed', 'TaskTimedOut')
)
GROUP BY machine, step_name
