-- uses: contract_months
SELECT sk_id_curr, max(months_balance) - min(months_balance) AS month_span
FROM contract_months
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
