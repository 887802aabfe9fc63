SELECT *
FROM ({{runs.status_changes}})
WHERE status = 'FAILED' AND string_split(state_machine_arn, ':')[-1]
    IN ('FormBatch', 'Reporting', 'FormBackup', 'AnomalySheets', 'Metadata')
