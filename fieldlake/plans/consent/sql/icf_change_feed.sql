WITH nights AS ({{consent.nights}}),
tonight AS ({{consent.nightly_values}}),
earlier AS (
    SELECT nights.run_date, tonight.* EXCLUDE (run_date)
    FROM tonight JOIN nights ON tonight.run_date = nights.previous_night
),
compared AS (
    SELECT run_date, extid,
        CASE WHEN b.extid IS NULL THEN 'added' WHEN a.extid IS NULL THEN 'removed' ELSE 'changed'
        END AS change_kind,
        concat_ws(',',
            if(a.safety_icf_status IS DISTINCT FROM b.safety_icf_status, 'safety_icf_status', NULL),
            if(a.efficacy_icf_status IS DISTINCT FROM b.efficacy_icf_status,
                'efficacy_icf_status', NULL),
            if(a.efficacy_status IS DISTINCT FROM b.efficacy_status, 'efficacy_status', NULL),
            if(a.most_recent_visit IS DISTINCT FROM b.most_recent_visit, 'most_recent_visit', NULL)
        ) AS differences
    FROM tonight AS a FULL JOIN earlier AS b USING (run_date, extid)
)
SELECT run_date, extid, change_kind,
    if(change_kind = 'changed', differences, NULL) AS changed_columns
FROM compared
WHERE run_date > (SELECT min(run_date) FROM nights)
    AND (change_kind <> 'changed' OR differences <> '')
