WITH peaks AS (
    SELECT max(windowtransactionamount) AS peak,
           count(*) OVER (ORDER BY max(windowtransactionamount) DESC) AS reached_by
    FROM (${patron_daily_windows}) GROUP BY ptnid),
budgets AS (
    SELECT *, all_patrons * budget_percent // 100 AS allowed_patrons
    FROM (SELECT unnest([1, 2, 5, 10, 20]) AS budget_percent, (SELECT count(*) FROM peaks) AS all_patrons))
SELECT budgets.*, min(peak) AS threshold, count(peak) AS alerted_patrons
FROM budgets LEFT JOIN peaks ON reached_by <= allowed_patrons GROUP BY ALL
