SELECT * FROM (${combined_metrics}) WHERE qualifieddebitamt >= 50
