SELECT ptnid, if(customernumber IS NULL, 'unlisted', 'unnamed') AS problem, count(*) AS transaction_count,
       sum(qualifieddebitamt)::DECIMAL(24,2) AS amount, min(trans_date) AS first_date,
       max(trans_date) AS last_date, count(DISTINCT src_property) AS property_count
FROM (${counted_rows}) LEFT JOIN (${patron_details}) ON customernumber = ptnid
WHERE coalesce(trim(customername, ' '), '') = ''
GROUP BY ALL
