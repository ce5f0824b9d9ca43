WITH RECURSIVE held AS (
    SELECT DISTINCT case_id, src_property, transid
    FROM stored_case_details SEMI JOIN stored_cases USING (case_id)),
stars AS (
    SELECT DISTINCT case_id AS a, min(case_id) OVER (PARTITION BY src_property, transid) AS b FROM held),
links AS (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
reached(case_id, other) AS (
    SELECT case_id, case_id FROM stored_cases
    UNION
    SELECT b, other FROM reached JOIN links ON a = case_id WHERE other < b),
members AS (SELECT case_id, min(other) AS family_id FROM reached GROUP BY case_id),
families AS (
    SELECT family_id, count(DISTINCT case_id) AS family_cases,
           count(DISTINCT (src_property, transid)) FILTER (transid IS NOT NULL) AS family_transactions,
           min(windowstartdate) AS family_start, max(windowenddate) AS family_end
    FROM members JOIN stored_cases USING (case_id) LEFT JOIN held USING (case_id)
    GROUP BY family_id)
SELECT * FROM members JOIN families USING (family_id)
