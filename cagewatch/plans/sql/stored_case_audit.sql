WITH transactions AS (
    SELECT case_id, src_property, transid, coalesce(max(qualifieddebitamt), 0) AS amount, count(*) AS listings
    FROM stored_case_details GROUP BY ALL),
totals AS (
    SELECT case_id, count(*) AS n, sum(amount) AS total, max(listings) AS listings,
           string_agg(transid::VARCHAR, '' ORDER BY transid::VARCHAR) AS ids
    FROM transactions GROUP BY case_id),
cases AS (
    SELECT *, min(case_id) OVER (PARTITION BY transmonitoringcasehashval) AS original FROM stored_cases),
checked AS (
    SELECT case_id, n, total, original IS NOT NULL AND n IS NOT NULL AS has_both, unnest([
        if(original IS NULL, 'no_case', NULL),
        if(n IS NULL, 'no_details', NULL),
        if(listings > 1, 'repeated_detail', NULL),
        if(original < case_id, 'repeated_hash', NULL),
        if(has_both AND windowtransactioncount IS DISTINCT FROM n, 'count_differs', NULL),
        if(has_both AND windowtransactionamount IS DISTINCT FROM total, 'amount_differs', NULL),
        if(transmonitoringcasehashval <> sha256(ptnid::VARCHAR || ruleid || transsource || ids),
           'hash_differs', NULL)]) AS finding
    FROM cases FULL JOIN totals USING (case_id))
SELECT case_id, finding, coalesce(n, 0) AS transaction_count, coalesce(total, 0)::DECIMAL(24,2) AS amount
FROM checked WHERE finding IS NOT NULL
