WITH types AS (
    SELECT dttypid, dttypname, true AS is_listed,
           (SELECT list(metric_name ORDER BY metric_name) FROM metric_types m
            WHERE m.dttypname = t.dttypname) AS metrics
    FROM (${current_types}) t),
used AS (SELECT dttypid, count(*) AS n, sum(debitamt) AS total FROM (${latest_transactions}) GROUP BY ALL)
SELECT dttypid, dttypname, coalesce(metrics, []) AS metric_names,
       CASE WHEN is_listed IS NULL THEN 'unlisted'
            WHEN metrics IS NULL THEN 'unmapped'
            WHEN list_has_any(metrics, ['tito_redeemed', 'cancel_credit_redeemed', 'eg_jackpot_redeemed'])
                THEN 'monitored'
            ELSE 'other_metric' END AS coverage,
       coalesce(n, 0) AS transaction_count, coalesce(total, 0)::DECIMAL(24,2) AS amount
FROM types FULL JOIN used USING (dttypid)
