SELECT * FROM (${load_window_metrics})
WHERE transdt::DATE BETWEEN DATE '2024-01-18' AND DATE '2024-01-30'
