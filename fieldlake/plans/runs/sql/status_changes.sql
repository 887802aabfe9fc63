SELECT DISTINCT event_id, event_time, detail.status, detail.state_machine_arn, detail.execution_arn
FROM status_events
WHERE event_source = 'aws.states' AND detail_type = 'Step Functions Execution Status Change'
