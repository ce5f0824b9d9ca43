SELECT ptnid, trans_date + ahead - 6 AS windowstartdate, trans_date + ahead AS windowenddate,
       count(*) AS windowtransactioncount, sum(qualifieddebitamt)::DECIMAL(24,2) AS windowtransactionamount
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS ahead FROM (${counted_rows}))
GROUP BY ALL
HAVING (count(*) >= 5 AND sum(qualifieddebitamt) > 400) OR sum(qualifieddebitamt) >= 700
