WITH nights AS ({{consent.nights}}),
members AS (
    SELECT DISTINCT run_date, metric, extid
    FROM ({{consent.icf_monitoring}})
    WHERE extid IS NOT NULL
),
members_before AS (
    SELECT nights.run_date, metric, extid
    FROM members JOIN nights ON members.run_date = nights.previous_night
),
moves AS (
    SELECT run_date, metric, count(members.extid) AS backlog,
        count(*) FILTER (members_before.extid IS NULL) AS entered,
        count(*) FILTER (members.extid IS NULL) AS cleared
    FROM members FULL JOIN members_before USING (run_date, metric, extid)
    GROUP BY ALL
),
grid AS (
    SELECT run_date, unnest([
        'Safety ICF Unresolved', 'Safety ICF Unverified', 'Safety ICF Missing',
        'Efficacy ICF Unresolved', 'Efficacy ICF Unverified',
        'Efficacy ICF Missing (Lost-Not Found)'
    ]) AS metric
    FROM nights
)
SELECT run_date, metric, coalesce(backlog, 0) AS backlog, coalesce(entered, 0) AS entered,
    coalesce(cleared, 0) AS cleared
FROM grid LEFT JOIN moves USING (run_date, metric)
