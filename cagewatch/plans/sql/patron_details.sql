SELECT customernumber,
       first(customername ORDER BY lastmoddate DESC, customername NULLS LAST) AS customername,
       count(*) AS listings, count(DISTINCT customername) AS name_variants
FROM mdm_customer GROUP BY customernumber
