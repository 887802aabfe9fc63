WITH backups AS (
    FROM (
        SELECT *, unnest([DATE '2023-11-28', DATE '2023-11-29', DATE '2023-11-30']) AS backup_date
        FROM submissions
    )
    WHERE landed_at <= backup_date + INTERVAL 21 HOUR
    QUALIFY row_number() OVER (PARTITION BY backup_date, instance_key ORDER BY landing_id DESC) = 1
)
SELECT b.backup_date, b.form_id, count(*) AS submission_count,
    sum(coalesce(len(b.answers), 0))::BIGINT AS answer_count,
    sum(coalesce(len(b.individuals), 0))::BIGINT AS individual_count,
    max(b.landing_id) AS last_landing_id, count(*) - count(earlier.landing_id) AS changed
FROM backups AS b
LEFT JOIN backups AS earlier
    ON earlier.landing_id = b.landing_id AND earlier.backup_date = b.backup_date - 1
GROUP BY ALL
