WITH grid AS (
    SELECT *, unnest([700, 1000, 2000]) AS amount_2
    FROM (SELECT *, unnest([400, 600]) AS amount_1
          FROM (SELECT *, unnest([3, 5, 8]) AS min_count
                FROM (SELECT unnest([25, 50, 100]) AS min_amount)))),
windows AS (
    SELECT DISTINCT min_amount, ptnid, transdt::DATE AS ends,
           count(*) OVER recent AS n, sum(qualifieddebitamt) OVER recent AS total,
           ptnid IN (SELECT ptnid FROM patron_reviews WHERE outcome = 'reported') AS is_reported
    FROM (SELECT *, unnest([25, 50, 100]) AS min_amount FROM (${combined_metrics}))
    WHERE ptnid IS NOT NULL AND qualifieddebitamt >= min_amount
    WINDOW recent AS (PARTITION BY min_amount, ptnid ORDER BY transdt::DATE RANGE INTERVAL 6 DAY PRECEDING))
SELECT grid.*, count(ptnid) AS alert_count, count(DISTINCT ptnid) AS patrons,
       count(DISTINCT ptnid) FILTER (is_reported) AS reported_patrons
FROM grid LEFT JOIN windows
    ON windows.min_amount = grid.min_amount AND ((n >= min_count AND total > amount_1) OR total >= amount_2)
GROUP BY ALL
