SELECT transmonitoringcasehashval, src_property, transid, transdt, qualifieddebitamt,
       ptnid AS customernumber, customername AS legalcustomername, transtypname AS transactiontype,
       qualifieddebitamt::DOUBLE AS transactiondebitamt, windowtransactionamount::DOUBLE AS debitamt,
       windowtransactioncount AS totalcustomertransactions, paperrefnum AS previousvalue,
       checknum AS change_attribute
FROM (${new_case_transactions})
