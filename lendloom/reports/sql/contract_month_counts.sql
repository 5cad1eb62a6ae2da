-- uses: contract_months
SELECT sk_id_curr, count(*) AS row_count, count(months_balance) AS dated_count
FROM contract_months
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
