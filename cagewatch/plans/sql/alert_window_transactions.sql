WITH latest AS (
    SELECT * FROM (${alert_windows})
    QUALIFY row_number() OVER (PARTITION BY ptnid ORDER BY windowenddate DESC) = 1)
SELECT r.*, windowstartdate, windowenddate, windowtransactioncount, windowtransactionamount
FROM (${qualified_transactions}) r
JOIN latest ON r.ptnid = latest.ptnid AND transdt::DATE BETWEEN windowstartdate AND windowenddate
