-- uses: payments as all_payments
-- The cutoff becomes part of the client id, which keeps the snapshots apart.
SELECT * REPLACE (
    {'cutoff': cutoff, 'id': sk_id_curr} AS sk_id_curr,
    days_instalment - cutoff AS days_instalment,
    if(days_entry_payment > cutoff, NULL, days_entry_payment - cutoff) AS days_entry_payment,
    if(days_entry_payment > cutoff, NULL, amt_payment) AS amt_payment)
FROM (SELECT *, unnest(range(0, -360, -30))::INT AS cutoff FROM all_payments)
WHERE days_instalment <= cutoff AND sk_id_curr IS NOT NULL
