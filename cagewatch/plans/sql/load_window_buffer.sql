WITH buffers AS (SELECT unnest([1, 2, 3, 5]) AS buffer_days),
days AS (SELECT DATE '2024-01-18' + i::INT AS trans_date FROM range(13) t(i)),
loaded AS (
    SELECT *
    FROM buffers JOIN devtrans ON load_date BETWEEN DATE '2024-01-21' - buffer_days AND DATE '2024-01-31'
    QUALIFY row_number() OVER (
        PARTITION BY buffer_days, src_property, transid ORDER BY lastmoddate DESC, load_date DESC) = 1),
seen AS (SELECT * FROM loaded JOIN (${type_metrics}) USING (dttypid) WHERE is_monitored),
totals AS (
    SELECT g.buffer_days, g.trans_date, count(s.transid) AS metric_rows,
           coalesce(sum(s.debitamt), 0)::DECIMAL(24,2) AS amount
    FROM (SELECT trans_date, unnest([1, 2, 3, 5]) AS buffer_days FROM days) g
    LEFT JOIN seen s ON s.buffer_days = g.buffer_days AND s.transdt::DATE = g.trans_date
    GROUP BY ALL)
SELECT t.*, t.metric_rows - least_buffer.metric_rows AS rows_gained
FROM totals t
JOIN totals least_buffer ON least_buffer.trans_date = t.trans_date AND least_buffer.buffer_days = 1
