-- The rule's output for each row of the relation runs, laid out as in standard_runs.
WITH loaded AS (
    SELECT * FROM runs JOIN devtrans ON load_date BETWEEN load_start AND load_end
    QUALIFY row_number() OVER (
        PARTITION BY run, src_property, transid ORDER BY lastmoddate DESC, load_date DESC) = 1),
counted AS (
    SELECT *, transdt::DATE AS trans_date
    FROM loaded JOIN (${type_metrics}) USING (dttypid)
    WHERE is_monitored AND ptnid IS NOT NULL AND debitamt >= min_amount
      AND transdt::DATE BETWEEN process_date - 7 - rolling_days AND process_date - 1),
ends AS (
    SELECT DISTINCT run, ptnid, trans_date - rolling_days AS windowstartdate, trans_date AS windowenddate
    FROM counted WHERE trans_date >= process_date - 1 - rolling_days),
windows AS (
    SELECT run, ptnid, windowstartdate, windowenddate, min_count, amount_1, amount_2,
           count(*) AS n, sum(debitamt)::DECIMAL(24,2) AS total,
           string_agg(transid::VARCHAR, '' ORDER BY transid::VARCHAR) AS ids
    FROM ends JOIN counted USING (run, ptnid)
    WHERE trans_date BETWEEN windowstartdate AND windowenddate
    GROUP BY ALL),
chosen AS (
    SELECT * FROM windows WHERE (n >= min_count AND total > amount_1) OR total >= amount_2
    QUALIFY row_number() OVER (PARTITION BY run, ptnid ORDER BY windowenddate DESC) = 1)
SELECT DISTINCT run, transsource, src_property, ptnid, transid, transdt, transtypname,
       debitamt AS qualifieddebitamt, paperrefnum, checknum, windowstartdate, windowenddate,
       n AS windowtransactioncount, total AS windowtransactionamount,
       sha256(ptnid::VARCHAR || ruleid || transsource || ids) AS transmonitoringcasehashval,
       customername, ruleid
FROM counted JOIN chosen USING (run, ptnid)
LEFT JOIN (${patron_details}) ON customernumber = ptnid
WHERE trans_date BETWEEN windowstartdate AND windowenddate
