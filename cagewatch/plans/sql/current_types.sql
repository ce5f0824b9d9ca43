SELECT dttypid, dttypname
FROM devtranstype
QUALIFY row_number() OVER (PARTITION BY dttypid ORDER BY lastmoddate DESC) = 1
