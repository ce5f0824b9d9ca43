WITH dates AS (SELECT DISTINCT load_date AS run, load_date AS process_date FROM devtrans),
runs AS (${standard_runs})
SELECT transmonitoringcasehashval, run AS process_date, ptnid, customername, transsource, src_property,
       transid, qualifieddebitamt, windowstartdate, windowenddate, windowtransactioncount,
       windowtransactionamount
FROM (${alerts_of_runs}) ANTI JOIN stored_cases USING (transmonitoringcasehashval)
WHERE transmonitoringcasehashval IS NOT NULL
QUALIFY run = min(run) OVER (PARTITION BY transmonitoringcasehashval)
