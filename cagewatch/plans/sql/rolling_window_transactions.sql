SELECT *, transdt::DATE - 6 AS windowstartdate, transdt::DATE AS windowenddate,
       count(*) OVER recent AS windowtransactioncount,
       (sum(qualifieddebitamt) OVER recent)::DECIMAL(24,2) AS windowtransactionamount
FROM (${qualified_transactions})
WINDOW recent AS (PARTITION BY ptnid ORDER BY transdt::DATE RANGE INTERVAL 6 DAY PRECEDING)
