SELECT src_property, metric_name, transdt::DATE AS trans_date, count(*) AS transaction_count,
       coalesce(sum(qualifieddebitamt), 0)::DECIMAL(24,2) AS amount,
       count(*) FILTER (qualifieddebitamt >= 50) AS qualified_count,
       coalesce(sum(qualifieddebitamt) FILTER (qualifieddebitamt >= 50), 0)::DECIMAL(24,2) AS qualified_amount
FROM (${combined_metrics}) GROUP BY ALL
