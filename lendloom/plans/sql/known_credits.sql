-- uses: credits as all_credits
SELECT history.*, decided_at
FROM all_credits AS history JOIN application USING (sk_id_curr)
WHERE received_at <= decided_at AND days_credit <= 0
