SELECT transmonitoringcasehashval, ruleid, ptnid, 9001::BIGINT AS jobrunid, '0' AS islookback,
       'ALL PROPERTIES' AS srcname, DATE '2024-01-31' AS process_date, DATE '2024-01-18' AS review_start,
       DATE '2024-01-30' AS review_end, count(*) AS detail_rows, min(transdt) AS first_transdt,
       max(transdt) AS last_transdt, list_sort(list(DISTINCT src_property)) AS property_names
FROM (${new_case_transactions}) GROUP BY transmonitoringcasehashval, ruleid, ptnid
