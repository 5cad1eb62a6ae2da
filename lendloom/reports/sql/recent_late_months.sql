-- uses: contract_months
SELECT sk_id_curr, count(*) FILTER (sk_dpd > 0 AND months_balance > -12) AS recent_late_count
FROM contract_months
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
