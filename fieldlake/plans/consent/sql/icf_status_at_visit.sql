SELECT parent_key, repeat_no, person.extid, todays_date AS visit_date,
    night.run_date AS snapshot_date, night.safety_icf_status
FROM safety_repeat_individual AS person
JOIN form_safety ON parent_key = instance_key
LEFT JOIN ({{consent.nightly_values}}) AS night
    ON night.extid = person.extid AND night.run_date < todays_date
QUALIFY row_number() OVER (PARTITION BY parent_key, repeat_no ORDER BY night.run_date DESC) = 1
