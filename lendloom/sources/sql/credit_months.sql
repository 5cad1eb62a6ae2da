SELECT * REPLACE (if(isnan(months_balance), NULL, months_balance) AS months_balance)
FROM bureau_balance
