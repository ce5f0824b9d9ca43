WITH paid AS (
    SELECT *, row_number() OVER (PARTITION BY src_property, ticket_ref ORDER BY transdt, transid) AS nth
    FROM (SELECT DISTINCT * EXCLUDE (metric_name), ${ticket_ref} AS ticket_ref FROM (${combined_metrics})))
SELECT src_property, ticket_ref, count(*) AS payouts, count(DISTINCT ptnid) AS patrons,
       min(transid) FILTER (nth = 1) AS first_transid,
       coalesce(sum(qualifieddebitamt), 0)::DECIMAL(24,2) AS amount,
       coalesce(sum(qualifieddebitamt) FILTER (nth > 1), 0)::DECIMAL(24,2) AS excess_amount
FROM paid WHERE ticket_ref IS NOT NULL GROUP BY src_property, ticket_ref HAVING count(*) > 1
