WITH split AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(raw_line, '|')] AS fields
    FROM devtrans_landing),
cells AS (
    SELECT line_id, unnest(range(12)) AS place, unnest(fields) AS text,
           unnest(['transid', 'ptnid', 'dttypid', 'creditamt', 'debitamt', 'devid', 'compexpire',
                   'paperrefnum', 'checknum', 'lastmoddate', 'transdt', 'transsource']) AS name
    FROM split WHERE len(fields) = 12),
faults AS (
    SELECT line_id, arg_min(name, place) AS name, arg_min(text, place) AS bad_value
    FROM cells
    WHERE CASE
        WHEN text = '' THEN name NOT IN ('transid', 'lastmoddate')
        WHEN name IN ('transid', 'ptnid', 'dttypid', 'devid') THEN regexp_full_match(text, '[0-9]{1,18}')
        WHEN name IN ('creditamt', 'debitamt') THEN regexp_full_match(text, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
        WHEN name IN ('compexpire', 'lastmoddate', 'transdt')
            THEN length(text) = 19 AND text >= '0001' AND TRY_CAST(text AS TIMESTAMP)::VARCHAR = text
        ELSE true END IS NOT TRUE
    GROUP BY line_id)
SELECT split.*, if(len(fields) = 12, name, 'field_count') AS reason, bad_value
FROM split LEFT JOIN faults USING (line_id)
