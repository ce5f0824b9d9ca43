WITH tested AS (
    SELECT *, windowtransactioncount >= 5 AND windowtransactionamount > 400 AS frequent,
           windowtransactionamount >= 700 AS large
    FROM (${patron_daily_windows}))
SELECT ptnid, windowstartdate, windowenddate, windowtransactioncount, windowtransactionamount,
       CASE WHEN frequent AND large THEN 'both' WHEN frequent THEN 'frequent' ELSE 'large' END AS alert_reason
FROM tested WHERE frequent OR large
