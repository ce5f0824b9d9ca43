WITH parts AS (
    SELECT a.ptnid, windowenddate, windowtransactionamount, src_property,
           count(*) AS n, sum(qualifieddebitamt)::DECIMAL(24,2) AS amount
    FROM (${alert_windows}) a
    JOIN (${counted_rows}) r ON r.ptnid = a.ptnid AND trans_date BETWEEN windowstartdate AND windowenddate
    GROUP BY ALL)
SELECT ptnid, windowenddate, windowtransactionamount, count(*) AS property_count,
       first(src_property ORDER BY amount DESC, src_property) AS top_property, max(amount) AS top_amount,
       NOT bool_or((n >= 5 AND amount > 400) OR amount >= 700) AS pooled_only
FROM parts GROUP BY ptnid, windowenddate, windowtransactionamount HAVING count(*) > 1
