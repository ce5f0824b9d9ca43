SELECT ruleid, ptnid, transsource, transmonitoringcasehashval, windowstartdate, windowenddate,
       windowtransactioncount, windowtransactionamount, count(*) AS detail_rows
FROM (${new_case_transactions}) GROUP BY ALL
