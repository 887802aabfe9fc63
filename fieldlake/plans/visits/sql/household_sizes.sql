SELECT members, count(*) AS households
FROM ({{visits.household_members}})
GROUP BY members
