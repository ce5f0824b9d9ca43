WITH counted AS (
    SELECT r.*, coalesce(m.survivor, ptnid) AS survivor
    FROM (${counted_rows}) r LEFT JOIN (${customer_merge_resolution}) m ON customernumber = ptnid),
windows AS (
    SELECT DISTINCT survivor, trans_date - 6 AS windowstartdate, trans_date AS windowenddate,
           count(*) OVER recent AS windowtransactioncount,
           (sum(qualifieddebitamt) OVER recent)::DECIMAL(24,2) AS windowtransactionamount
    FROM counted
    WINDOW recent AS (PARTITION BY survivor ORDER BY trans_date RANGE INTERVAL 6 DAY PRECEDING)),
latest AS (
    SELECT * FROM windows
    WHERE (windowtransactioncount >= 5 AND windowtransactionamount > 400) OR windowtransactionamount >= 700
    QUALIFY row_number() OVER (PARTITION BY survivor ORDER BY windowenddate DESC) = 1),
parts AS (
    SELECT latest.*, ptnid, count(*) AS n, sum(qualifieddebitamt) AS total
    FROM latest JOIN counted USING (survivor)
    WHERE trans_date BETWEEN windowstartdate AND windowenddate GROUP BY ALL)
SELECT * EXCLUDE (ptnid, n, total), count(*) AS accounts,
       NOT bool_or((n >= 5 AND total > 400) OR total >= 700) AS merged_only
FROM parts GROUP BY ALL
