SELECT 1 AS entry_no, 'test query' AS query_name, 'dwh/test/' AS prefix, 'extid' AS column_names,
    count(*) AS row_count, count(DISTINCT extid) AS distinct_extids
FROM metadata_safety
UNION ALL
SELECT 2, 'Query for summary monitoring icf metrics', 'dwh/summary_monitoring_icf_metrics/',
    'run_date,metric,metric_aging_group,source,extid,age', count(*), count(DISTINCT extid)
FROM ({{consent.icf_monitoring}})
