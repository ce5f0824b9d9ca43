SELECT dttypid, dttypname AS transtypname, metric_name,
       metric_name IN ('tito_redeemed', 'cancel_credit_redeemed', 'eg_jackpot_redeemed') AS is_monitored
FROM (${current_types}) JOIN metric_types USING (dttypname)
