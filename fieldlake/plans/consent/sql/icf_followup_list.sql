WITH latest AS (SELECT max(run_date)::DATE FROM icf_hist),
forms AS (
    SELECT extid, metric, max(age) AS age
    FROM ({{consent.icf_monitoring}})
    WHERE run_date = (FROM latest) AND extid IS NOT NULL
        AND (metric_aging_group IS NOT NULL OR metric LIKE '%Missing%')
    GROUP BY ALL
),
last_visits AS (
    SELECT extid, todays_date AS last_visit_date, hhid, wid
    FROM safety_repeat_individual JOIN form_safety ON parent_key = instance_key
    WHERE todays_date <= (FROM latest)
    QUALIFY row_number() OVER (PARTITION BY extid ORDER BY todays_date DESC, instance_key DESC) = 1
)
FROM forms LEFT JOIN last_visits USING (extid)
