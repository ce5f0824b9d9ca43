SELECT * FROM (${combined_metrics}) WHERE metric_name = 'eg_jackpot_redeemed'
