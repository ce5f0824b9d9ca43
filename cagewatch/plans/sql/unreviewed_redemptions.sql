-- A run reviews a date on the 13 days after it, and reads a file on its day and the 13 after.
SELECT DISTINCT transsource, src_property, ptnid, transid, transdt, transtypname,
       debitamt AS qualifieddebitamt, paperrefnum, checknum, load_date,
       (load_date - transdt::DATE)::INT AS lag_days
FROM (${latest_transactions}) JOIN (${type_metrics}) USING (dttypid)
WHERE is_monitored AND ptnid IS NOT NULL AND transdt IS NOT NULL AND debitamt >= 50
  AND greatest(transdt::DATE + 1, load_date) > least(transdt::DATE + 13, load_date + 13)
