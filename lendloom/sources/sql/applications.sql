SELECT * REPLACE (
    if(isnan(amt_income_total), NULL, amt_income_total) AS amt_income_total,
    if(isnan(amt_credit), NULL, amt_credit) AS amt_credit)
FROM application
