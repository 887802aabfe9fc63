SELECT extid FROM metadata_safety
