SELECT *, transdt::DATE AS trans_date FROM (${qualified_transactions}) WHERE ptnid IS NOT NULL
