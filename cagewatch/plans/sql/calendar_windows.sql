SELECT ptnid, windowenddate - 6 AS windowstartdate, windowenddate, count(*) AS windowtransactioncount,
       sum(qualifieddebitamt)::DECIMAL(24,2) AS windowtransactionamount,
       (count(*) >= 5 AND sum(qualifieddebitamt) > 400) OR sum(qualifieddebitamt) >= 700 AS is_alert,
       bool_or(transdt::DATE = windowenddate) AS is_anchored
FROM (${load_window_metrics})
JOIN (SELECT DATE '2024-01-24' + i::INT AS windowenddate FROM range(7) t(i))
    ON transdt::DATE BETWEEN windowenddate - 6 AND windowenddate
WHERE ptnid IS NOT NULL AND qualifieddebitamt >= 50
GROUP BY ptnid, windowenddate
