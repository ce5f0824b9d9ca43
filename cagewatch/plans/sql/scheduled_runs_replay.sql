WITH accepted AS (
    SELECT request_id AS run, env_schema, ruleid, checked.process_date
    FROM (${run_request_validation}) checked JOIN run_requests USING (request_id) WHERE verdict = 'ok'),
runs AS (
    SELECT *, process_date - 2 - raw_load_days AS load_start, process_date AS load_end
    FROM accepted JOIN (${rule_settings}) USING (env_schema, ruleid) WHERE is_valid),
alerts AS (
    SELECT run, transid, transmonitoringcasehashval AS hash,
           run = min(run) OVER (PARTITION BY env_schema, transmonitoringcasehashval) AND NOT (
               env_schema = 'dbo'
               AND transmonitoringcasehashval IN (SELECT transmonitoringcasehashval FROM stored_cases)) AS is_new
    FROM (${alerts_of_runs}) JOIN runs USING (run)),
done AS (
    SELECT run, load_start, process_date - 7 - rolling_days AS review_start, process_date - 1 AS review_end,
           count(transid) AS alert_rows, count(DISTINCT hash) AS found_cases,
           count(DISTINCT hash) FILTER (is_new) AS new_cases
    FROM runs LEFT JOIN alerts USING (run) GROUP BY ALL)
SELECT run AS request_id, env_schema, process_date,
       if(load_start IS NULL, 'no_settings', 'done') AS run_status, done.* EXCLUDE (run)
FROM accepted LEFT JOIN done USING (run)
