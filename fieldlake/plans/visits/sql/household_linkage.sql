WITH RECURSIVE members AS (
    SELECT DISTINCT hhid, extid
    FROM form_safety JOIN safety_repeat_individual ON parent_key = instance_key
    WHERE hhid <> '00000000' AND extid <> '00000000-00'
),
connected (hhid, other) AS (
    SELECT hhid, hhid FROM members
    UNION
    SELECT connected.hhid, b.hhid
    FROM connected JOIN members AS a ON a.hhid = other JOIN members AS b USING (extid)
)
SELECT connected.hhid, min(other) AS group_hhid, count(DISTINCT other) AS households,
    count(DISTINCT extid) AS participants
FROM connected JOIN members ON members.hhid = other
GROUP BY 1
