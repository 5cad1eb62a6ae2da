-- uses: credits
SELECT * EXCLUDE (received_at)
FROM credits
WHERE credit_active = 'Active' AND days_credit > -365 AND credit_type IS DISTINCT FROM 'XNA'
