-- uses: credit_totals
SELECT sk_id_curr, coalesce(debt_total / nullif(credit_total, 0), 0) AS debt_ratio
FROM credit_totals
