WITH held AS (SELECT DISTINCT case_id, src_property, transid FROM stored_case_details),
chained AS (
    SELECT case_id, ptnid, lag(case_id) OVER series AS previous_case_id,
           (windowenddate - lag(windowenddate) OVER series)::INT AS days_since
    FROM stored_cases
    WINDOW series AS (PARTITION BY ruleid, ptnid, transsource ORDER BY windowenddate, case_id)),
common AS (
    SELECT c.case_id, count(*) AS n
    FROM chained c
    JOIN held own ON own.case_id = c.case_id
    JOIN held earlier ON earlier.case_id = c.previous_case_id
        AND earlier.src_property = own.src_property AND earlier.transid = own.transid
    GROUP BY c.case_id)
SELECT c.*, coalesce(n, 0) AS shared_count,
       (SELECT count(*) FROM held WHERE held.case_id = c.case_id) - coalesce(n, 0) AS added_count,
       (SELECT count(*) FROM held WHERE held.case_id = c.previous_case_id) - coalesce(n, 0) AS dropped_count
FROM chained c LEFT JOIN common USING (case_id)
