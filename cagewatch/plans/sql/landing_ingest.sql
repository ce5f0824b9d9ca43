SELECT line_id,
       TRY_CAST(fields[1] AS BIGINT) AS transid, TRY_CAST(fields[2] AS BIGINT) AS ptnid,
       TRY_CAST(fields[3] AS BIGINT) AS dttypid, TRY_CAST(fields[4] AS DECIMAL(14,2)) AS creditamt,
       TRY_CAST(fields[5] AS DECIMAL(14,2)) AS debitamt, TRY_CAST(fields[6] AS BIGINT) AS devid,
       TRY_CAST(fields[7] AS TIMESTAMP) AS compexpire, nullif(fields[8], '') AS paperrefnum,
       nullif(fields[9], '') AS checknum, TRY_CAST(fields[10] AS TIMESTAMP) AS lastmoddate,
       TRY_CAST(fields[11] AS TIMESTAMP) AS transdt, nullif(fields[12], '') AS transsource,
       src_property, load_date
FROM (${checked_lines}) WHERE reason IS NULL
