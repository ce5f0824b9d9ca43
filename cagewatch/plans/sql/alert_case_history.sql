WITH alerted AS (
    SELECT DISTINCT ptnid, customername, windowenddate, windowtransactionamount
    FROM (${rule_case_transactions})),
earlier AS (
    SELECT ptnid, count(DISTINCT transmonitoringcasehashval) AS cases, count(DISTINCT ruleid) AS rules,
           max(process_date) AS last_case_date
    FROM stored_cases WHERE process_date < DATE '2024-01-31' GROUP BY ptnid),
last_review AS (
    SELECT * FROM patron_reviews WHERE outcome IS NOT NULL AND review_date < DATE '2024-01-31'
    QUALIFY row_number() OVER (PARTITION BY ptnid ORDER BY review_date DESC, review_id DESC) = 1)
SELECT alerted.*, coalesce(cases, 0) AS earlier_cases, coalesce(rules, 0) AS earlier_rules, last_case_date,
       review_date AS last_review_date, outcome AS last_outcome
FROM alerted LEFT JOIN earlier USING (ptnid) LEFT JOIN last_review USING (ptnid)
