WITH runs AS (
    SELECT *, if(env_schema = 'dbo', 0, 1) AS run
    FROM (${configured_runs}) WHERE ruleid = '20' AND env_schema IN ('dbo', 'uat'))
SELECT ptnid,
       CASE WHEN end_0 IS NULL THEN 'uat_only' WHEN end_1 IS NULL THEN 'prod_only' ELSE if_both END AS difference,
       end_0 AS prod_end, count_0 AS prod_count, amount_0 AS prod_amount,
       end_1 AS uat_end, count_1 AS uat_count, amount_1 AS uat_amount
FROM (${compared_runs})
