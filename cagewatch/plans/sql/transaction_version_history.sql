WITH versions AS (
    SELECT src_property, transid, lastmoddate, ptnid, dttypid, debitamt,
           min(load_date) OVER same AS first_load_date, count(*) OVER same AS deliveries
    FROM devtrans
    WINDOW same AS (PARTITION BY src_property, transid, lastmoddate)
    QUALIFY row_number() OVER (same ORDER BY load_date DESC) = 1)
SELECT src_property, transid, lastmoddate, row_number() OVER history AS version_number,
       lead(lastmoddate) OVER history AS valid_to, ptnid, dttypid, debitamt, first_load_date, deliveries,
       (debitamt - lag(debitamt) OVER history)::DECIMAL(24,2) AS debit_change,
       row_number() OVER history > 1 AND ptnid IS DISTINCT FROM lag(ptnid) OVER history AS patron_changed
FROM versions
WINDOW history AS (PARTITION BY src_property, transid ORDER BY lastmoddate)
