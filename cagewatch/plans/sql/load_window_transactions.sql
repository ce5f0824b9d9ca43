SELECT * EXCLUDE (remarks)
FROM devtrans
WHERE load_date BETWEEN DATE '2024-01-18' AND DATE '2024-01-31'
QUALIFY row_number() OVER (
    PARTITION BY src_property, transid ORDER BY lastmoddate DESC, load_date DESC) = 1
