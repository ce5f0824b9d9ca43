WITH patrons AS (
    SELECT src_property, date_trunc('week', trans_date)::DATE AS week_start, ptnid,
           count(*) AS transaction_count, sum(qualifieddebitamt)::DECIMAL(24,2) AS amount
    FROM (${counted_rows}) GROUP BY ALL)
SELECT src_property, week_start, (row_number() OVER (peers ORDER BY amount DESC, ptnid))::INT AS place,
       ptnid, transaction_count, amount, amount::DOUBLE / (sum(amount) OVER peers)::DOUBLE AS amount_share
FROM patrons
WINDOW peers AS (PARTITION BY src_property, week_start)
QUALIFY place <= 10
