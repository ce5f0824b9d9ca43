SELECT DISTINCT * EXCLUDE (load_date, remarks) FROM devtrans
