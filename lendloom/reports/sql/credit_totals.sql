-- uses: credits
SELECT sk_id_curr, sum(amt_credit_sum) AS credit_total, sum(amt_credit_sum_debt) AS debt_total
FROM credits
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
