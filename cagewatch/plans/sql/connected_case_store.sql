WITH dates AS (
    SELECT day AS run, day AS process_date
    FROM (SELECT load_date AS day FROM devtrans UNION SELECT DATE '2024-01-31')),
runs AS (${production_runs}),
filed AS (
    SELECT * FROM (${alerts_of_runs}) ANTI JOIN stored_cases USING (transmonitoringcasehashval)
    WHERE transmonitoringcasehashval IS NOT NULL
    QUALIFY run = min(run) OVER (PARTITION BY transmonitoringcasehashval)),
archived AS (
    SELECT * FROM stored_cases
    QUALIFY case_id = min(case_id) OVER (PARTITION BY transmonitoringcasehashval)),
in_order AS (
    SELECT *, row_number() OVER patron - 1 AS earlier_cases,
           lag(transmonitoringcasehashval) OVER patron AS previous_hash
    FROM (SELECT transmonitoringcasehashval, ruleid, ptnid, transsource, windowenddate, process_date,
                 'archive' AS filed_by FROM archived
          UNION
          SELECT transmonitoringcasehashval, ruleid, ptnid, transsource, windowenddate, run,
                 if(run = DATE '2024-01-31', 'daily', 'stream') FROM filed)
    WINDOW patron AS (PARTITION BY ptnid ORDER BY process_date, windowenddate, transmonitoringcasehashval)),
held AS (
    SELECT transmonitoringcasehashval, transid,
           earlier_cases = min(earlier_cases) OVER (PARTITION BY ptnid, src_property, transid) AS is_new
    FROM (SELECT transmonitoringcasehashval, src_property, transid
          FROM archived JOIN stored_case_details USING (case_id)
          UNION SELECT transmonitoringcasehashval, src_property, transid FROM filed)
    JOIN in_order USING (transmonitoringcasehashval))
SELECT transmonitoringcasehashval, ruleid, ptnid, transsource, windowenddate, process_date, filed_by,
       count(transid) AS transaction_count, earlier_cases, previous_hash,
       count(*) FILTER (is_new) AS new_transactions
FROM in_order LEFT JOIN held USING (transmonitoringcasehashval)
GROUP BY ALL
