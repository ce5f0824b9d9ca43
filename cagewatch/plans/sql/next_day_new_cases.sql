WITH dates AS (SELECT i AS run, DATE '2024-01-30' + i::INT AS process_date FROM range(2) t(i)),
runs AS (${standard_runs}),
day_before AS (SELECT * FROM (${alerts_of_runs}) WHERE run = 0)
SELECT transmonitoringcasehashval, ptnid, transsource, windowstartdate, windowenddate,
       windowtransactioncount, windowtransactionamount, detail_rows,
       ptnid IN (SELECT ptnid FROM day_before) AS alerted_day_before
FROM (${cases_of_runs})
ANTI JOIN stored_cases USING (transmonitoringcasehashval)
ANTI JOIN day_before USING (transmonitoringcasehashval)
