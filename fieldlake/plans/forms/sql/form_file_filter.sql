SELECT object_key, split_part(object_key, '/', 1) AS site,
    regexp_replace(split_part(object_key, '/', -1), '^(\.*[^.].*)\.[^.]*$', '\1') AS fid
FROM form_files
WHERE split_part(object_key, '/', 2) LIKE 'clean-form%'
    AND object_key LIKE '%.csv%' AND object_key NOT LIKE '%-repeat%'
