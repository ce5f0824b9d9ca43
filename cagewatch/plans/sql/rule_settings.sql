WITH latest AS (
    SELECT env_schema, ruleid, param_name, trim(param_value, ' ') AS text
    FROM rule_params
    QUALIFY row_number() OVER (
        PARTITION BY env_schema, ruleid, param_name ORDER BY lastmoddate DESC, param_id DESC) = 1),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, '[0-9]{1,3}') THEN TRY_CAST(text AS INT) END AS whole,
           CASE WHEN regexp_full_match(text, '[0-9]{1,12}(\.[0-9]{1,2})?')
                THEN TRY_CAST(text AS DECIMAL(14,2)) END AS money
    FROM latest),
settings AS (
    SELECT env_schema, ruleid,
           max(whole) FILTER (param_name = 'days_to_generate_rolling_window') AS rolling_days,
           max(whole) FILTER (param_name = 'RawDataLoadDays') AS raw_load_days,
           max(money) FILTER (param_name = 'transactionAmountThreshold') AS min_amount,
           max(whole) FILTER (param_name = 'transactionCountThreshold') AS min_count,
           max(money) FILTER (param_name = 'debitAmountThreshold_1') AS amount_1,
           max(money) FILTER (param_name = 'debitAmountThreshold_2') AS amount_2
    FROM typed GROUP BY ALL)
SELECT *,
       rolling_days + raw_load_days + min_amount + min_count + amount_1 + amount_2 IS NOT NULL AS is_valid
FROM settings
