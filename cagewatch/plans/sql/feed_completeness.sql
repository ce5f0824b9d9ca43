WITH expected AS (
    SELECT src_property, unnest((
        SELECT generate_series(min(load_date), max(load_date), INTERVAL 1 DAY) FROM devtrans))::DATE AS load_date
    FROM (SELECT DISTINCT src_property FROM devtrans)),
delivered AS (
    SELECT *, load_date - lastmoddate::DATE AS lag_days,
           load_date = min(load_date) OVER (PARTITION BY src_property, transid) AS is_first_day
    FROM devtrans)
SELECT src_property, load_date, count(transid) AS row_count, count(transid) = 0 AS is_missing,
       count(transid) - count(DISTINCT (transid, lastmoddate)) FILTER (transid IS NOT NULL) AS repeated_rows,
       count(DISTINCT transid) FILTER (is_first_day) AS new_transactions,
       count(*) FILTER (lag_days > 1) AS late_rows, max(lag_days)::INT AS max_lag_days
FROM expected LEFT JOIN delivered USING (src_property, load_date)
GROUP BY src_property, load_date
