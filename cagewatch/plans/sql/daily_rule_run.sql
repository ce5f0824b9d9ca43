WITH runs AS (SELECT *, 0 AS run FROM (${configured_runs}) WHERE env_schema = 'dbo' AND ruleid = '20')
SELECT transmonitoringcasehashval, ptnid, transsource, windowstartdate, windowenddate,
       windowtransactioncount, windowtransactionamount, 9001::BIGINT AS jobrunid, '0' AS islookback,
       4::BIGINT AS attribute_rows, detail_rows, detail_amount
FROM (${cases_of_runs}) ANTI JOIN stored_cases USING (transmonitoringcasehashval)
