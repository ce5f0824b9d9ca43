WITH alerts AS (
    SELECT *, row_number() OVER (PARTITION BY ptnid ORDER BY windowenddate) AS nth FROM (${alert_windows}))
SELECT windowenddate, count(*) AS checked_windows,
       count(*) FILTER (alert_reason = 'frequent') AS frequent_only,
       count(*) FILTER (alert_reason = 'large') AS large_only,
       count(*) FILTER (alert_reason = 'both') AS both_branches,
       count(*) FILTER (nth = 1) AS first_time_patrons,
       count(alert_reason) / count(*) AS alert_rate
FROM (${patron_daily_windows}) LEFT JOIN alerts USING (ptnid, windowenddate)
GROUP BY windowenddate
