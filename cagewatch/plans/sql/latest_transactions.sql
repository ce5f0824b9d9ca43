SELECT * EXCLUDE (remarks)
FROM devtrans
QUALIFY row_number() OVER (
    PARTITION BY src_property, transid ORDER BY lastmoddate DESC, load_date DESC) = 1
