WITH staged AS (
    SELECT 'loaded' AS stage, transid, ptnid, debitamt FROM devtrans
    WHERE load_date BETWEEN DATE '2024-01-18' AND DATE '2024-01-31'
    UNION ALL SELECT 'deduplicated', transid, ptnid, debitamt FROM (${load_window_transactions})
    UNION ALL SELECT 'in_metrics', transid, ptnid, qualifieddebitamt FROM (${load_window_metrics})
    UNION ALL SELECT 'reviewed', transid, ptnid, qualifieddebitamt FROM (${reviewed_metrics})
    UNION ALL SELECT 'qualified', transid, ptnid, qualifieddebitamt FROM (${reviewed_metrics})
    WHERE qualifieddebitamt >= 50
    UNION ALL SELECT 'alerted', transid, ptnid, qualifieddebitamt FROM (${rule_case_transactions}))
SELECT stage, count(transid) AS row_count, count(DISTINCT ptnid) AS patrons,
       coalesce(sum(debitamt), 0)::DECIMAL(24,2) AS amount
FROM (SELECT unnest(['loaded', 'deduplicated', 'in_metrics', 'reviewed', 'qualified', 'alerted']) AS stage)
LEFT JOIN staged USING (stage)
GROUP BY stage
