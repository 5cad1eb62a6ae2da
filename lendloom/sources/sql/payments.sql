SELECT * REPLACE (
    if(isnan(days_instalment), NULL, days_instalment) AS days_instalment,
    if(isnan(days_entry_payment), NULL, days_entry_payment) AS days_entry_payment,
    if(isnan(amt_instalment), NULL, amt_instalment) AS amt_instalment,
    if(isnan(amt_payment), NULL, amt_payment) AS amt_payment)
FROM installments_payments
