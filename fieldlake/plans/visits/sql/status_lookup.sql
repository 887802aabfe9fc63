SELECT extid, starting_safety_status
FROM safety_repeat_individual JOIN metadata_safety USING (extid)
