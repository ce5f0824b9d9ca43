WITH candidates AS (SELECT * FROM (${latest_transactions}) UNION ALL BY NAME SELECT * FROM (${landing_ingest}))
SELECT * EXCLUDE (line_id),
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN bool_or(line_id IS NULL) OVER same THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM candidates
WINDOW same AS (PARTITION BY src_property, transid)
QUALIFY row_number() OVER (same ORDER BY lastmoddate DESC, load_date DESC, line_id DESC NULLS LAST) = 1
