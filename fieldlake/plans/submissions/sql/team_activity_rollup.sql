WITH teams AS (
    SELECT translate(trim(wid, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        AS worker, min(team) AS listed_team
    FROM ext_workers
    GROUP BY 1
),
done AS (
    SELECT hhid, submitted_at, coalesce(
        translate(trim(wid, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        '(none)') AS worker
    FROM ({{submissions.current_versions}})
)
SELECT CASE grouping(team, worker) WHEN 0 THEN 'worker' WHEN 1 THEN 'team' ELSE 'all' END AS grain,
    team, worker AS wid, count(*) AS submission_count, count(DISTINCT hhid) AS households,
    count(DISTINCT submitted_at::DATE) AS active_days
FROM (SELECT *, coalesce(listed_team, '(none)') AS team FROM done LEFT JOIN teams USING (worker))
GROUP BY ROLLUP (team, worker)
