SELECT machine, error_name,
    CASE WHEN cause IS NULL THEN 'missing' WHEN json_type(document) = 'OBJECT' THEN 'json'
        ELSE 'unreadable' END AS cause_kind,
    if(json_type(document, '$.reason') = 'VARCHAR', document ->> '$.reason', NULL) AS reason,
    if(json_type(document, '$.container.exit_code') IN ('BIGINT', 'UBIGINT'),
        try_cast(document ->> '$.container.exit_code' AS BIGINT), NULL) AS exit_code,
    count(*) AS failures, count(DISTINCT execution_arn) AS runs, max(ts) AS last_seen
FROM (SELECT *, if(json_valid(cause), cause, NULL) AS document FROM ({{runs.named_events}}))
WHERE event_type = 'TaskFailed'
GROUP BY ALL
