WITH parts AS (
    SELECT ptnid, metric_name, windowenddate, windowtransactioncount AS n, windowtransactionamount AS total,
           count(*) AS transaction_count, sum(qualifieddebitamt)::DECIMAL(24,2) AS amount
    FROM (${alert_window_transactions}) GROUP BY ALL)
SELECT ptnid, metric_name, windowenddate, transaction_count, amount,
       amount::DOUBLE / total::DOUBLE AS amount_share,
       NOT ((n - transaction_count >= 5 AND total - amount > 400) OR total - amount >= 700) AS is_decisive
FROM parts
