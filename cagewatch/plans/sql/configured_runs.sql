-- A run for 2024-01-31 per schema and rule with valid settings.
SELECT *, DATE '2024-01-31' AS process_date, DATE '2024-01-29' - raw_load_days AS load_start,
       DATE '2024-01-31' AS load_end
FROM (${rule_settings}) WHERE is_valid
