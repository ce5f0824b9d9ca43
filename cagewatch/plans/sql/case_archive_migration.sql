WITH targets AS (
    SELECT case_id, min(case_id) OVER (PARTITION BY transmonitoringcasehashval) AS target_case_id,
           list_count([windowstartdate::TEXT, windowenddate::TEXT, windowtransactioncount::TEXT,
                       windowtransactionamount::TEXT]) AS facts
    FROM stored_cases),
sources AS (SELECT case_id, count(*) AS n FROM stored_case_details GROUP BY case_id),
kept AS (
    SELECT target_case_id AS case_id, count(*) AS transactions, sum(greatest) AS amount
    FROM (SELECT target_case_id, max(qualifieddebitamt) AS greatest
          FROM stored_case_details JOIN targets USING (case_id)
          GROUP BY target_case_id, src_property, transid)
    GROUP BY target_case_id)
SELECT case_id,
       CASE WHEN target_case_id = case_id THEN 'kept'
            WHEN target_case_id < case_id THEN 'merged' ELSE 'orphaned' END AS action,
       target_case_id, coalesce(n, 0) AS source_rows,
       if(action = 'kept', facts, 0)::BIGINT AS attribute_rows, (action = 'kept')::BIGINT AS creation_rows,
       coalesce(transactions, 0) AS detail_rows, coalesce(amount, 0)::DECIMAL(24,2) AS detail_amount,
       if(action = 'orphaned', n, 0) AS quarantined_rows
FROM targets FULL JOIN sources USING (case_id) LEFT JOIN kept USING (case_id)
