SELECT ptnid, windowstartdate, windowenddate, windowtransactioncount, windowtransactionamount,
       count(*) AS day_count, sum(qualifieddebitamt)::DECIMAL(24,2) AS day_amount
FROM (${rolling_window_transactions}) WHERE ptnid IS NOT NULL GROUP BY ALL
