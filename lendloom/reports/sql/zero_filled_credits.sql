-- uses: credits
SELECT sk_id_curr, sk_id_bureau, credit_active, days_credit, coalesce(COLUMNS('^amt_'), 0)
FROM credits
