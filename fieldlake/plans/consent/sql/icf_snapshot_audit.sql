WITH days AS (
    SELECT unnest(generate_series(min(run_date)::DATE, max(run_date)::DATE, INTERVAL 1 DAY))::DATE
        AS day
    FROM icf_hist
),
all_rows AS (
    SELECT run_date::DATE AS day, count(*) AS row_count, count(*) - count(extid) AS null_extids,
        count(*) FILTER (len([
            text
            FOR text IN [
                safety_date, efficacy_date, safety_verification_date, efficacy_verification_date
            ]
            IF length(text) <> 10 OR try_cast(text AS DATE)::VARCHAR IS DISTINCT FROM text
        ]) > 0) AS bad_date_rows
    FROM icf_hist
    GROUP BY 1
),
distinct_rows AS (
    SELECT day, sum(n)::BIGINT AS n, count(extid) FILTER (n > 1) AS conflicting_extids
    FROM (
        SELECT run_date::DATE AS day, extid, count(*) AS n
        FROM (SELECT DISTINCT * FROM icf_hist)
        GROUP BY ALL
    )
    GROUP BY day
)
SELECT day AS run_date, coalesce(row_count, 0) AS row_count,
    coalesce(row_count - n, 0) AS repeated_rows, coalesce(null_extids, 0) AS null_extids,
    coalesce(conflicting_extids, 0) AS conflicting_extids,
    coalesce(bad_date_rows, 0) AS bad_date_rows
FROM days LEFT JOIN all_rows USING (day) LEFT JOIN distinct_rows USING (day)
