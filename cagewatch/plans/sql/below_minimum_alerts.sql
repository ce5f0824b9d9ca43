WITH windows AS (
    SELECT DISTINCT ptnid, transdt::DATE - 6 AS windowstartdate, transdt::DATE AS windowenddate,
           count(*) OVER recent AS windowtransactioncount,
           (sum(qualifieddebitamt) OVER recent)::DECIMAL(24,2) AS windowtransactionamount
    FROM (${combined_metrics})
    WHERE ptnid IS NOT NULL AND qualifieddebitamt >= 40 AND qualifieddebitamt < 50
    WINDOW recent AS (PARTITION BY ptnid ORDER BY transdt::DATE RANGE INTERVAL 6 DAY PRECEDING)),
latest AS (
    SELECT * FROM windows
    WHERE (windowtransactioncount >= 5 AND windowtransactionamount > 400) OR windowtransactionamount >= 700
    QUALIFY row_number() OVER (PARTITION BY ptnid ORDER BY windowenddate DESC) = 1),
alerts AS (${alert_windows})
SELECT *, EXISTS (
    SELECT 1 FROM alerts a
    WHERE a.ptnid = w.ptnid AND a.windowenddate BETWEEN w.windowstartdate AND w.windowenddate) AS seen_by_rule
FROM latest w
