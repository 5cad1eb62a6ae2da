SELECT * REPLACE (
    if(isnan(months_balance), NULL, months_balance) AS months_balance,
    if(isnan(sk_dpd), NULL, sk_dpd) AS sk_dpd,
    if(isnan(sk_dpd_def), NULL, sk_dpd_def) AS sk_dpd_def,
    if(isnan(cnt_instalment), NULL, cnt_instalment) AS cnt_instalment,
    if(isnan(cnt_instalment_future), NULL, cnt_instalment_future) AS cnt_instalment_future)
FROM pos_cash_balance
