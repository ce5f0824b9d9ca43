WITH steps AS (
    SELECT *, windowenddate - lag(windowenddate) OVER (PARTITION BY ptnid ORDER BY windowenddate) AS step
    FROM (${alert_windows})),
numbered AS (
    SELECT *, count(*) FILTER (step > 6) OVER (PARTITION BY ptnid ORDER BY windowenddate) AS episode
    FROM steps),
episodes AS (
    SELECT ptnid, min(windowstartdate) AS episode_start, max(windowenddate) AS episode_end,
           count(*) AS window_count, max(windowtransactionamount) AS peak_amount
    FROM numbered GROUP BY ptnid, episode)
SELECT e.*, count(*) AS transaction_count, sum(qualifieddebitamt)::DECIMAL(24,2) AS amount
FROM episodes e
JOIN (${counted_rows}) r ON r.ptnid = e.ptnid AND trans_date BETWEEN episode_start AND episode_end
GROUP BY ALL
