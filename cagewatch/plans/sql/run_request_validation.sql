WITH tested AS (
    SELECT *, CASE
        WHEN run_test_mode = 'unit_test_only' THEN 'skipped'
        WHEN (regexp_full_match(process_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND TRY_CAST(process_date AS DATE) >= DATE '0001-01-01') IS NOT TRUE THEN 'bad_date'
        WHEN regexp_full_match(jobrunid, '[0-9]{1,18}') IS NOT TRUE THEN 'bad_job_run'
        WHEN (env IN ('UAT', 'PROD')) IS NOT TRUE THEN 'bad_env'
        WHEN (run_test_mode IN ('no', 'prod_data_test', 'data_test')) IS NOT TRUE THEN 'bad_mode'
        WHEN (env_schema IN ('uat', 'dbo', 'uomd')) IS NOT TRUE THEN 'bad_schema'
        WHEN ruleid IS DISTINCT FROM '20' THEN 'bad_rule'
        ELSE 'ok' END AS verdict
    FROM run_requests)
SELECT request_id, verdict,
       CASE WHEN verdict = 'ok' THEN TRY_CAST(process_date AS DATE) END AS process_date,
       CASE WHEN verdict = 'ok' THEN TRY_CAST(jobrunid AS BIGINT) END AS jobrunid,
       CASE WHEN verdict = 'ok' THEN if(islookback = 'yes', '1', '0') END AS islookback
FROM tested
