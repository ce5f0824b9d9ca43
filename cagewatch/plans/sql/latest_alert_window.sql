SELECT ptnid, windowstartdate, windowenddate, windowtransactioncount, windowtransactionamount,
       list_sort(list(transid::VARCHAR)) AS transids, windowenddate >= DATE '2024-01-24' AS is_recent
FROM (${alert_window_transactions}) GROUP BY ALL
