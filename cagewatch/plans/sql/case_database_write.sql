-- The database must end with the same cases as the Parquet store.
${daily_rule_run}
