WITH timed AS (FROM form_safety WHERE start_time < end_time)
SELECT a.instance_key, wid, a.hhid, a.start_time, a.end_time, count(*) AS others
FROM timed AS a JOIN timed AS b USING (wid)
WHERE a.instance_key <> b.instance_key AND b.start_time < a.end_time AND b.end_time > a.start_time
GROUP BY ALL
