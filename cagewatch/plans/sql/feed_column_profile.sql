WITH cells AS (
    SELECT src_property, column_name, cell, count(*) AS n
    FROM (SELECT COLUMNS(* EXCLUDE (load_date, remarks))::VARCHAR FROM devtrans)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        transid, ptnid, dttypid, creditamt, debitamt, devid, compexpire, paperrefnum, checknum,
        lastmoddate, transdt, transsource))
    GROUP BY ALL)
SELECT src_property, column_name, sum(n)::BIGINT AS row_count,
       sum(if(cell IS NULL, n, 0))::BIGINT AS null_rows,
       sum(if(trim(cell, ' ') = '', n, 0))::BIGINT AS blank_rows,
       count(cell) AS distinct_values, max(if(cell IS NULL, 0, n)) AS top_value_rows
FROM cells GROUP BY ALL
