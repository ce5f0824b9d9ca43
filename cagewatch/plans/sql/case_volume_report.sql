WITH cases AS (
    SELECT *, date_trunc('month', process_date)::DATE AS filed_month,
           ptnid IN (SELECT ptnid FROM patron_reviews WHERE outcome = 'reported') AS is_reported
    FROM stored_cases
    QUALIFY row_number() OVER (PARTITION BY transmonitoringcasehashval ORDER BY case_id) = 1)
SELECT ruleid, filed_month, count(*) AS case_count, count(*) FILTER (islookback = '1') AS lookback_cases,
       count(DISTINCT ptnid) AS patrons, count(DISTINCT ptnid) FILTER (is_reported) AS reported_patrons,
       max(windowtransactionamount) AS largest_amount
FROM cases GROUP BY ROLLUP (ruleid, filed_month) HAVING count(*) > 0
