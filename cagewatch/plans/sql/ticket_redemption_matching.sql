WITH legs AS (
    SELECT metric_name, src_property, transid, ptnid, transdt, ${ticket_ref} AS ticket_ref
    FROM (${latest_transactions}) JOIN (${type_metrics}) USING (dttypid) WHERE transdt IS NOT NULL)
SELECT r.* EXCLUDE (metric_name), i.transid AS issue_transid, i.ptnid AS issue_ptnid,
       i.transdt AS issue_transdt, coalesce(r.ptnid <> i.ptnid, false) AS is_handover
FROM (SELECT * FROM legs WHERE metric_name = 'tito_redeemed') r
LEFT JOIN (SELECT * FROM legs WHERE metric_name = 'tito_issued') i
    ON i.src_property = r.src_property AND i.ticket_ref = r.ticket_ref
    AND i.transdt <= r.transdt AND i.transid <> r.transid
QUALIFY row_number() OVER (PARTITION BY r.src_property, r.transid ORDER BY i.transdt DESC, i.transid DESC) = 1
