WITH runs AS (
    SELECT execution_arn,
        arg_max(ts, seq) FILTER (event_type = 'ExecutionStarted') AS started_at,
        arg_max(ts, seq) FILTER (event_type IN ('ExecutionSucceeded', 'ExecutionFailed'))
            AS ended_at,
        string_agg('*Step:* ' || step_name || ' - *Status:* ' || CASE event_type
            WHEN 'TaskSucceeded' THEN 'Succeeded :white_check_mark:'
            WHEN 'TaskFailed' THEN 'Failed :x:'
        END, chr(10) ORDER BY seq) AS lines
    FROM ({{runs.named_events}})
    GROUP BY execution_arn
)
SELECT event_id, execution_arn, string_split(execution_arn, ':')[-2] AS machine,
    coalesce(strftime(started_at, '%d-%m-%Y %H:%M:%S'), '') AS start_time,
    coalesce(strftime(ended_at, '%d-%m-%Y %H:%M:%S'), '') AS end_time,
    coalesce(lines, '') AS step_lines
FROM ({{runs.failure_alerts}}) LEFT JOIN runs USING (execution_arn)
