SELECT execution_arn, machine, 'Execution' || outcome AS end_type, ended_at,
    CASE
        WHEN coalesce(machine, '')
            NOT IN ('FormBatch', 'Reporting', 'FormBackup', 'AnomalySheets', 'Metadata')
            THEN 'machine_not_watched'
        WHEN outcome <> 'Failed' THEN 'status_not_watched'
        ELSE 'event_missing'
    END AS reason
FROM ({{runs.execution_summary}}) ANTI JOIN ({{runs.failure_alerts}}) USING (execution_arn)
WHERE outcome NOT IN ('Succeeded', 'Unfinished')
