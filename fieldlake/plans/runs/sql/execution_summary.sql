SELECT execution_arn, machine,
    arg_max(ts, seq) FILTER (event_type = 'ExecutionStarted') AS started_at,
    arg_max(ts, seq) FILTER (is_end) AS ended_at,
    coalesce(arg_max(event_type[10:], seq) FILTER (is_end), 'Unfinished') AS outcome,
    epoch_us(ended_at) - epoch_us(started_at) AS duration_us, count(*) AS event_count,
    count(*) FILTER (event_type = 'TaskSucceeded') AS steps_succeeded,
    count(*) FILTER (event_type = 'TaskFailed') AS steps_failed,
    arg_max(step_name, seq) FILTER (event_type = 'TaskFailed') AS last_failed_step
FROM ({{runs.named_events}})
GROUP BY execution_arn, machine
