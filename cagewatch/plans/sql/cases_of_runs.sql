-- One row per case that each row of the relation runs finds.
SELECT run, transmonitoringcasehashval, ruleid, ptnid, transsource, windowstartdate, windowenddate,
       windowtransactioncount, windowtransactionamount,
       count(*) AS detail_rows, sum(qualifieddebitamt)::DECIMAL(24,2) AS detail_amount
FROM (${alerts_of_runs}) WHERE transmonitoringcasehashval IS NOT NULL GROUP BY ALL
