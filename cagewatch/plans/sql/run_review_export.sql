WITH dates AS (SELECT i AS run, DATE '2024-01-30' + i::INT AS process_date FROM range(2) t(i)),
runs AS (${production_runs}),
found AS (${alerts_of_runs}),
day_before AS (
    SELECT * FROM found ANTI JOIN stored_cases USING (transmonitoringcasehashval)
    WHERE run = 0 AND transmonitoringcasehashval IS NOT NULL),
hashes AS (
    SELECT transmonitoringcasehashval FROM stored_cases
    UNION SELECT transmonitoringcasehashval FROM day_before),
held AS (
    SELECT src_property, transid FROM stored_case_details
    UNION SELECT src_property, transid FROM day_before)
SELECT f.* EXCLUDE (run),
       CASE WHEN transmonitoringcasehashval IS NULL THEN 'no_hash'
            WHEN transmonitoringcasehashval IN (FROM hashes) THEN 'known' ELSE 'new' END AS disposition,
       EXISTS (FROM held h WHERE h.src_property = f.src_property AND h.transid = f.transid) AS filed_before
FROM found f WHERE run = 1
