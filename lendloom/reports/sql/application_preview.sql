-- uses: applications
SELECT sk_id_curr, target, name_contract_type, code_gender, amt_income_total
FROM applications
ORDER BY sk_id_curr
LIMIT 5
