WITH seen AS (
    SELECT DISTINCT ptnid, src_property, transid, transdt
    FROM devtrans WHERE ptnid IS NOT NULL AND transdt IS NOT NULL),
paused AS (
    SELECT *, transdt > lag(transdt) OVER (PARTITION BY ptnid, src_property ORDER BY transdt)
                        + INTERVAL 2 HOUR AS follows_pause
    FROM seen),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY ptnid, src_property ORDER BY transdt) AS visit
    FROM paused)
SELECT ptnid, src_property, min(transdt) AS visit_start, max(transdt) AS visit_end, count(*) AS sightings
FROM numbered GROUP BY ptnid, src_property, visit
