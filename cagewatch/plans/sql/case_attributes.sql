WITH cases AS (${unfiled_cases})
SELECT transmonitoringcasehashval,
       unnest(['WindowStartDate', 'WindowEndDate', 'WindowTransactionCount', 'WindowTransactionAmount'])
           AS attribute_name,
       unnest([windowstartdate::VARCHAR, windowenddate::VARCHAR, windowtransactioncount::VARCHAR,
               windowtransactionamount::VARCHAR]) AS attribute_value
FROM cases
