WITH forms AS (
    SELECT
        min(try_cast(safety_date AS DATE)) FILTER (
            length(safety_date) = 10 AND try_cast(safety_date AS DATE)::VARCHAR = safety_date
        ) AS signed,
        min(run_date::DATE) FILTER (safety_icf_status IS NOT NULL) AS reviewed_on,
        max(run_date::DATE) AS last_night
    FROM icf_hist
    WHERE extid IS NOT NULL
    GROUP BY extid
),
waits AS (
    SELECT date_trunc('week', signed)::DATE AS signed_week, reviewed_on,
        (coalesce(reviewed_on, last_night) - signed)::INTEGER AS wait_days
    FROM forms
    WHERE signed >= (SELECT min(run_date)::DATE FROM icf_hist)
),
steps AS (
    SELECT signed_week, wait_days, count(*) AS reviewed,
        (
            SELECT count(*) FROM waits AS other
            WHERE other.signed_week = waits.signed_week AND other.wait_days >= waits.wait_days
        ) AS at_risk
    FROM waits
    WHERE reviewed_on IS NOT NULL AND wait_days >= 0
    GROUP BY signed_week, wait_days
)
SELECT *,
    product(1 - reviewed / at_risk) OVER (PARTITION BY signed_week ORDER BY wait_days)
        AS share_waiting
FROM steps
