-- uses: earlier_applications as all_earlier_applications
SELECT history.*
FROM all_earlier_applications AS history JOIN application USING (sk_id_curr)
WHERE received_at <= decided_at AND days_decision <= 0
