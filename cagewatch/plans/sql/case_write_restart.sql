SELECT transmonitoringcasehashval, 1::BIGINT AS case_rows, 4::BIGINT AS attribute_rows,
       1::BIGINT AS creation_rows, count(*) AS detail_rows,
       sum(qualifieddebitamt)::DECIMAL(24,2) AS detail_amount
FROM (${new_case_transactions}) GROUP BY transmonitoringcasehashval
