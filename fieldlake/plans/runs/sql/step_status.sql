SELECT execution_arn, seq,
    row_number() OVER (PARTITION BY execution_arn ORDER BY seq)::INTEGER AS step_no,
    step_name, event_type[5:] AS step_result, run_events > 300 AS truncated
FROM ({{runs.named_events}})
WHERE event_no <= 300 AND event_type IN ('TaskSucceeded', 'TaskFailed')
