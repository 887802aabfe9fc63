SELECT *, string_split(execution_arn, ':')[-2] AS machine,
    coalesce(last_value(state_entered.state_name IGNORE NULLS) OVER run, '') AS step_name,
    last_value(if(event_type = 'TaskStarted', ts, NULL) IGNORE NULLS) OVER run AS task_started_at,
    row_number() OVER run AS event_no, count(*) OVER (PARTITION BY execution_arn) AS run_events,
    event_type IN ('ExecutionSucceeded', 'ExecutionFailed', 'ExecutionAborted', 'ExecutionTimedOut')
        AS is_end
FROM (SELECT DISTINCT * FROM execution_history)
WINDOW run AS (PARTITION BY execution_arn ORDER BY seq)
