SELECT src_property, transid, case_id, ruleid, ptnid, windowenddate,
       count(*) OVER holders AS case_count, min(process_date) OVER holders AS first_filed
FROM (SELECT DISTINCT case_id, src_property, transid FROM stored_case_details)
JOIN stored_cases USING (case_id)
WINDOW holders AS (PARTITION BY src_property, transid)
QUALIFY row_number() OVER (holders ORDER BY windowenddate DESC, case_id DESC) = 1
