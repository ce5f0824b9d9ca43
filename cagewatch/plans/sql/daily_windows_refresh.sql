WITH earlier_files AS (SELECT * FROM devtrans WHERE load_date <= DATE '2024-01-30'),
stored AS (WITH devtrans AS (SELECT * FROM earlier_files) SELECT * FROM (${patron_daily_windows})),
fresh AS (${patron_daily_windows})
SELECT ptnid, windowenddate,
       CASE WHEN stored.day_count IS NULL THEN 'inserted'
            WHEN fresh.day_count IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type,
       stored.windowtransactioncount AS old_count, stored.windowtransactionamount AS old_amount,
       fresh.windowtransactioncount AS new_count, fresh.windowtransactionamount AS new_amount
FROM stored FULL JOIN fresh USING (ptnid, windowenddate)
WHERE old_count IS DISTINCT FROM new_count OR old_amount IS DISTINCT FROM new_amount
