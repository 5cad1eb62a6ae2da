SELECT * REPLACE (
    if(isnan(days_decision), NULL, days_decision) AS days_decision,
    if(isnan(amt_application), NULL, amt_application) AS amt_application,
    if(isnan(amt_credit), NULL, amt_credit) AS amt_credit,
    if(isnan(amt_annuity), NULL, amt_annuity) AS amt_annuity,
    if(isnan(cnt_payment), NULL, cnt_payment) AS cnt_payment,
    if(isnan(amt_down_payment), NULL, amt_down_payment) AS amt_down_payment)
FROM previous_application
