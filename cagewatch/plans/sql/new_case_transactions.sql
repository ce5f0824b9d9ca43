SELECT * FROM (${rule_case_transactions}) ANTI JOIN stored_cases USING (transmonitoringcasehashval)
WHERE transmonitoringcasehashval IS NOT NULL
