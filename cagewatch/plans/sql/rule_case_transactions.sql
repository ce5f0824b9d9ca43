WITH dates AS (SELECT 0 AS run, DATE '2024-01-31' AS process_date),
runs AS (${standard_runs})
SELECT * EXCLUDE (run) FROM (${alerts_of_runs})
