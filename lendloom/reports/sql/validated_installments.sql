-- uses: payments
SELECT sk_id_curr, sk_id_prev, days_instalment, days_entry_payment, amt_instalment, amt_payment
FROM payments
