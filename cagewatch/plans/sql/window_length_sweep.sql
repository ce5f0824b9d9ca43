WITH windows AS (
    SELECT DISTINCT window_days, ptnid, trans_date,
           count(*) OVER recent AS n, sum(qualifieddebitamt) OVER recent AS total
    FROM (SELECT *, unnest([1, 3, 7, 14, 28]) AS window_days FROM (${counted_rows}))
    WINDOW recent AS (
        PARTITION BY window_days, ptnid ORDER BY trans_date - DATE '1970-01-01' RANGE window_days - 1 PRECEDING)),
alerted AS (
    SELECT window_days, ptnid, count(*) AS alert_count, min(trans_date) AS first_alert_date,
           max(total)::DECIMAL(24,2) AS peak_amount
    FROM windows WHERE (n >= 5 AND total > 400) OR total >= 700 GROUP BY ALL)
SELECT a.*, (weekly.first_alert_date - a.first_alert_date)::INT AS days_earlier
FROM alerted a LEFT JOIN alerted weekly ON weekly.ptnid = a.ptnid AND weekly.window_days = 7
