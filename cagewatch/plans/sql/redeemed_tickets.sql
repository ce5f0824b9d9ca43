SELECT * FROM (${combined_metrics}) WHERE metric_name = 'tito_redeemed'
