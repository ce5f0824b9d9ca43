WITH RECURSIVE links AS MATERIALIZED (${ticket_neighbours}),
reached(ptnid, hops, nearest_reported) USING KEY (ptnid) AS (
    SELECT DISTINCT ptnid, 0, ptnid FROM patron_reviews WHERE outcome = 'reported'
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_reported)
    FROM reached JOIN links ON a = ptnid
    WHERE b NOT IN (SELECT ptnid FROM recurring.reached)
    GROUP BY b)
SELECT * FROM reached
