-- uses: payments_per_cutoff as payments, installments_features
SELECT sk_id_curr.cutoff AS cutoff_day, * REPLACE (sk_id_curr.id AS sk_id_curr)
FROM installments_features
