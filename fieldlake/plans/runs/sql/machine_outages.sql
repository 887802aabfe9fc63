WITH runs AS (
    SELECT state_machine_arn, execution_arn, min(event_time) AS ended_at,
        bool_or(status = 'FAILED') AS failed
    FROM ({{runs.status_changes}})
    WHERE status IN ('FAILED', 'SUCCEEDED')
        AND state_machine_arn IS NOT NULL AND execution_arn IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT *, row_number() OVER machine AS run_no, lead(ended_at) OVER machine AS next_end,
        row_number() OVER machine - row_number() OVER (
            PARTITION BY state_machine_arn, failed ORDER BY ended_at, execution_arn
        ) AS island
    FROM runs
    WINDOW machine AS (PARTITION BY state_machine_arn ORDER BY ended_at, execution_arn)
)
SELECT state_machine_arn, arg_min(execution_arn, run_no) AS first_execution_arn,
    min(ended_at) AS began_at, count(*) AS failed_runs,
    last(next_end ORDER BY run_no) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(began_at)) // 1000000 AS recovery_seconds
FROM islands
WHERE failed
GROUP BY state_machine_arn, island
