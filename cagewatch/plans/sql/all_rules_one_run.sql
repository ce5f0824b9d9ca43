WITH runs AS (SELECT *, ruleid AS run FROM (${configured_runs}) WHERE env_schema = 'dbo')
SELECT ruleid, ptnid, transsource, transmonitoringcasehashval, windowstartdate, windowenddate,
       windowtransactioncount, windowtransactionamount, detail_rows
FROM (${cases_of_runs})
