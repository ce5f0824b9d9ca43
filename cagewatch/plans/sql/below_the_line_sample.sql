WITH population AS (
    SELECT ptnid, windowtransactionamount AS peak_amount, windowenddate AS peak_date,
           CASE WHEN peak_amount >= 560 THEN 'near' WHEN peak_amount > 400 THEN 'middle' ELSE 'low' END AS band
    FROM (${patron_daily_windows}) ANTI JOIN (${alert_windows}) USING (ptnid)
    QUALIFY row_number() OVER (PARTITION BY ptnid ORDER BY peak_amount DESC, peak_date DESC) = 1)
SELECT ptnid, band,
       (row_number() OVER (PARTITION BY band ORDER BY sha256('draw1:' || ptnid::VARCHAR)))::INT AS draw_order,
       count(*) OVER (PARTITION BY band) AS band_size, peak_amount, peak_date
FROM population QUALIFY draw_order <= 100
