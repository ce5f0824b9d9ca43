-- Each patron's window under runs 0 and 1 of the relation runs.
WITH sides AS (
    SELECT DISTINCT run, ptnid, windowenddate AS ends, windowtransactioncount AS n,
           windowtransactionamount AS total
    FROM (${alerts_of_runs}))
SELECT ptnid, a.ends AS end_0, a.n AS count_0, a.total AS amount_0,
       b.ends AS end_1, b.n AS count_1, b.total AS amount_1,
       if(a.ends = b.ends AND a.n = b.n AND a.total = b.total, 'same', 'changed') AS if_both
FROM (SELECT * FROM sides WHERE run = 0) a FULL JOIN (SELECT * FROM sides WHERE run = 1) b USING (ptnid)
