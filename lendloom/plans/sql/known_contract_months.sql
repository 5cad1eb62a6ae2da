-- uses: contract_months as all_contract_months
SELECT history.*
FROM all_contract_months AS history JOIN application USING (sk_id_curr)
WHERE received_at <= decided_at AND months_balance <= 0
