WITH dates AS (SELECT 0 AS run, DATE '2024-01-24' AS process_date),
as_run AS (${standard_runs}),
runs AS (
    SELECT * FROM as_run
    UNION ALL
    SELECT * REPLACE (1 AS run, DATE '0001-01-01' AS load_start, DATE '9999-12-31' AS load_end) FROM as_run)
SELECT ptnid,
       CASE WHEN end_0 IS NULL THEN 'missed' WHEN end_1 IS NULL THEN 'withdrawn' ELSE if_both END AS impact,
       end_0 AS run_end, count_0 AS run_count, amount_0 AS run_amount,
       end_1 AS hindsight_end, count_1 AS hindsight_count, amount_1 AS hindsight_amount
FROM (${compared_runs})
