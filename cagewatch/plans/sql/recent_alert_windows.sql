SELECT DISTINCT ptnid, windowstartdate, windowenddate, windowtransactioncount, windowtransactionamount
FROM (${rule_case_transactions})
