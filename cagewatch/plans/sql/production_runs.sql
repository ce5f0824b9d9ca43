-- Runs with production's stored settings, if valid, for the relation dates(run, process_date).
SELECT *, process_date - 2 - raw_load_days AS load_start, process_date AS load_end
FROM dates, (${rule_settings}) WHERE is_valid AND env_schema = 'dbo' AND ruleid = '20'
