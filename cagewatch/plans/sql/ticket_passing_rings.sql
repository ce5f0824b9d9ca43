WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM (${ticket_neighbours}) WHERE handovers >= 2),
reached(ptnid, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT b, other FROM reached JOIN links ON a = ptnid WHERE other < b),
members AS (
    SELECT ptnid, ring_id, count(*) AS partners, sum(handovers) AS handovers
    FROM (SELECT ptnid, min(other) AS ring_id FROM reached GROUP BY ptnid) JOIN links ON a = ptnid
    GROUP BY ALL),
alerted AS (SELECT DISTINCT ptnid, true AS is_alerted FROM (${alert_windows}))
SELECT ptnid, ring_id, count(*) OVER ring AS ring_size, partners,
       (sum(handovers) OVER ring // 2)::BIGINT AS ring_handovers, count(is_alerted) OVER ring AS alerted_members
FROM members LEFT JOIN alerted USING (ptnid)
WINDOW ring AS (PARTITION BY ring_id)
