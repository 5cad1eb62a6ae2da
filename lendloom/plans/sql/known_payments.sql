-- uses: payments as all_payments
SELECT history.* REPLACE (
    if(days_entry_payment > 0, NULL, days_entry_payment) AS days_entry_payment,
    if(days_entry_payment > 0, NULL, amt_payment) AS amt_payment)
FROM all_payments AS history JOIN application USING (sk_id_curr)
WHERE received_at <= decided_at AND days_instalment <= 0
