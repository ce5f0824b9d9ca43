WITH legs AS (
    SELECT metric_name, src_property, transid, ptnid, transdt, ${ticket_ref} AS ticket_ref
    FROM devtrans JOIN (${type_metrics}) USING (dttypid))
SELECT DISTINCT src_property, ticket_ref,
       i.transid AS issue_transid, i.ptnid AS issue_ptnid, i.transdt AS issue_transdt,
       r.transid AS redeem_transid, r.ptnid AS redeem_ptnid, r.transdt AS redeem_transdt
FROM legs i JOIN legs r USING (src_property, ticket_ref)
WHERE i.metric_name = 'tito_issued' AND r.metric_name = 'tito_redeemed'
  AND i.transid <> r.transid AND i.ptnid <> r.ptnid
  AND r.transdt BETWEEN i.transdt AND i.transdt + INTERVAL 72 HOUR
