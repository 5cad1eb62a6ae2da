-- uses: known_credits, credit_months as all_credit_months
SELECT sk_id_curr || '/' || sk_id_bureau AS sk_id_bureau, months_balance, status
FROM all_credit_months
JOIN (SELECT DISTINCT sk_id_curr, sk_id_bureau, decided_at FROM known_credits) USING (sk_id_bureau)
WHERE received_at <= decided_at AND months_balance <= 0
