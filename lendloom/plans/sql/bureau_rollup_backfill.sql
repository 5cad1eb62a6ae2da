-- uses: credits_per_cutoff as credits, credit_months_per_cutoff as credit_months, bureau_rollup
SELECT sk_id_curr.cutoff AS cutoff_month, * REPLACE (sk_id_curr.id AS sk_id_curr)
FROM bureau_rollup
