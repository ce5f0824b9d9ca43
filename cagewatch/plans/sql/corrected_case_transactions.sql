WITH dates AS (SELECT 0 AS run, DATE '2024-01-24' AS process_date),
runs AS (${standard_runs}),
today AS (SELECT DISTINCT * EXCLUDE (metric_name) FROM (${combined_metrics}))
SELECT transmonitoringcasehashval, f.transid, f.src_property, t.transid IS NULL AS is_voided,
       list_filter([
           CASE WHEN f.transsource IS DISTINCT FROM t.transsource THEN 'transsource' END,
           CASE WHEN f.ptnid IS DISTINCT FROM t.ptnid THEN 'ptnid' END,
           CASE WHEN f.transdt IS DISTINCT FROM t.transdt THEN 'transdt' END,
           CASE WHEN f.transtypname IS DISTINCT FROM t.transtypname THEN 'transtypname' END,
           CASE WHEN f.qualifieddebitamt IS DISTINCT FROM t.qualifieddebitamt THEN 'qualifieddebitamt' END,
           CASE WHEN f.paperrefnum IS DISTINCT FROM t.paperrefnum THEN 'paperrefnum' END,
           CASE WHEN f.checknum IS DISTINCT FROM t.checknum THEN 'checknum' END
       ], lambda name: name IS NOT NULL AND t.transid IS NOT NULL) AS changed_columns,
       f.transsource, f.ptnid, f.transdt, f.transtypname, f.qualifieddebitamt, f.paperrefnum, f.checknum,
       t.transsource AS current_transsource, t.ptnid AS current_ptnid, t.transdt AS current_transdt,
       t.transtypname AS current_transtypname, t.qualifieddebitamt AS current_qualifieddebitamt,
       t.paperrefnum AS current_paperrefnum, t.checknum AS current_checknum
FROM (${alerts_of_runs}) f
LEFT JOIN today t ON t.transid = f.transid AND t.src_property = f.src_property
WHERE transmonitoringcasehashval IS NOT NULL AND (is_voided OR len(changed_columns) > 0)
