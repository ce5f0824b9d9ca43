WITH judged AS (
    SELECT *,
           CASE WHEN process_date >= DATE '2023-09-01' THEN 'current'
                WHEN ptnid IN (SELECT ptnid FROM patron_reviews WHERE coalesce(outcome = 'reported', true))
                THEN 'held' ELSE 'purged' END AS action,
           (SELECT count(*) FROM stored_case_details d WHERE d.case_id = c.case_id) AS details_before
    FROM stored_cases c)
SELECT case_id, process_date, action, details_before,
       if(action = 'purged', 0, details_before) AS details_after, action != 'purged' AS is_stored,
       bool_or(action = 'purged') OVER (PARTITION BY transmonitoringcasehashval) AS is_remembered
FROM judged
