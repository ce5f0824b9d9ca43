WITH newest AS (SELECT max(load_date) AS as_of FROM devtrans),
dates AS (
    SELECT DISTINCT load_date + i::INT AS run, run AS process_date
    FROM devtrans, range(14) t(i), newest WHERE run <= as_of),
runs AS (${standard_runs}),
raised AS (SELECT DISTINCT run, ptnid AS patron, windowenddate FROM (${alerts_of_runs}))
SELECT ptnid, episode_start, episode_end, amount, min(run) AS first_raised,
       (min(run) - (episode_start + 7))::INT AS delay_days,
       CASE WHEN count(run) > 0 THEN 'raised'
            WHEN episode_start + 7 > (FROM newest) THEN 'not_due' ELSE 'missed' END AS status
FROM (${alert_episodes})
LEFT JOIN raised ON patron = ptnid AND windowenddate BETWEEN episode_start AND episode_end
GROUP BY ptnid, episode_start, episode_end, amount
