SELECT * FROM (${combined_metrics}) WHERE metric_name = 'cancel_credit_redeemed'
