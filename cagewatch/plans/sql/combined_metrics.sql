SELECT metric_name, transsource, src_property, ptnid, transid, transdt, transtypname,
       debitamt AS qualifieddebitamt, paperrefnum, checknum
FROM (${latest_transactions}) JOIN (${type_metrics}) USING (dttypid)
WHERE is_monitored AND transdt IS NOT NULL
