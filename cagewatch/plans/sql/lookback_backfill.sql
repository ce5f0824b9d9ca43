WITH dates AS (SELECT DATE '2023-12-12' + i::INT AS run, run AS process_date FROM range(56) t(i)),
runs AS (${standard_runs})
SELECT transmonitoringcasehashval, run AS process_date, ptnid, transsource, windowstartdate, windowenddate,
       windowtransactioncount, windowtransactionamount, detail_rows, detail_amount,
       count(*) OVER same AS dates_seen, '1' AS islookback
FROM (${cases_of_runs}) ANTI JOIN stored_cases USING (transmonitoringcasehashval)
WINDOW same AS (PARTITION BY transmonitoringcasehashval)
QUALIFY run = min(run) OVER same
