WITH RECURSIVE staff (wid, supervisor) AS (
    SELECT translate(trim(COLUMNS(['wid', 'supervisor_wid']), ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    FROM ext_workers
),
people (wid, member) AS (
    SELECT wid, wid FROM staff WHERE wid IS NOT NULL
    UNION
    SELECT people.wid, staff.wid
    FROM people JOIN staff ON staff.supervisor = people.member
    WHERE staff.wid IS NOT NULL
),
reports AS (
    SELECT resolution_id,
        translate(trim(anomalies_reports_to_wid, ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS member,
        NOT EXISTS (FROM anomalies_resolution AS r WHERE r.resolution_id = d.resolution_id)
            AS is_open
    FROM anomalies_detection AS d
)
SELECT wid, count(DISTINCT member) AS people, count(DISTINCT resolution_id) AS anomalies,
    count(DISTINCT resolution_id) FILTER (is_open) AS open_anomalies
FROM people LEFT JOIN reports USING (member)
GROUP BY wid
