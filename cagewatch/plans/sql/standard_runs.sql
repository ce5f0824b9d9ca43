-- Runs with the standard settings, for the relation dates(run, process_date).
SELECT run, process_date, '20' AS ruleid, 6 AS rolling_days, process_date - 13 AS load_start,
       process_date AS load_end, 50 AS min_amount, 5 AS min_count, 400 AS amount_1, 700 AS amount_2
FROM dates
