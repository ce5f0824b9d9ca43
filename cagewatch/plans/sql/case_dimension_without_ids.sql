SELECT DISTINCT transmonitoringcasehashval, ruleid, ptnid, customername, transsource, windowstartdate,
       windowenddate, windowtransactioncount, windowtransactionamount
FROM (${new_case_transactions})
