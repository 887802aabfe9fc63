WITH safety AS (FROM icf_hist),
efficacy AS (FROM icf_hist WHERE efficacy_status IS NOT NULL),
entries (run_date, extid, source, metric, since) AS (
    SELECT run_date, extid, 'Safety ICF', 'Safety ICF Unresolved', safety_verification_date
    FROM safety WHERE safety_icf_status = 'Rectification'
    UNION ALL
    SELECT run_date, extid, 'Safety ICF', 'Safety ICF Unverified', safety_date
    FROM safety WHERE safety_icf_status IS NULL AND safety_date IS NOT NULL
    UNION ALL
    SELECT run_date, extid, 'Safety ICF', 'Safety ICF Missing', safety_date
    FROM safety WHERE safety_icf_status = 'Lost-Not Found'
    UNION ALL
    SELECT run_date, extid, 'Efficacy ICF', 'Efficacy ICF Unresolved', efficacy_verification_date
    FROM efficacy WHERE efficacy_icf_status = 'Rectification'
    UNION ALL
    SELECT run_date, extid, 'Efficacy ICF', 'Efficacy ICF Unverified', efficacy_date
    FROM efficacy WHERE efficacy_icf_status IS NULL AND efficacy_date IS NOT NULL
    UNION ALL
    SELECT run_date, extid, 'Efficacy ICF', 'Efficacy ICF Missing (Lost-Not Found)', efficacy_date
    FROM efficacy WHERE efficacy_icf_status = 'Lost-Not Found'
),
aged AS (
    SELECT *,
        CASE WHEN length(since) = 10 AND try_cast(since AS DATE)::VARCHAR = since
            THEN run_date::DATE - try_cast(since AS DATE) END AS age
    FROM entries
)
SELECT run_date::DATE AS run_date, metric,
    CASE
        WHEN metric LIKE '%Unverified' AND age > 30 THEN source || ' Missing (Unverified >30 days)'
        WHEN metric LIKE '%Unverified' AND age > 20 THEN 'Safety ICF Unverified >20days'
        WHEN metric LIKE '%Unresolved' AND age > 20 THEN 'Safety ICF Unresolved >20days'
    END AS metric_aging_group,
    source, extid, age
FROM aged
