-- uses: credits
SELECT * EXCLUDE (credit_type, received_at),
    if(credit_active = 'Active', 1, 0) AS is_active,
    if(credit_active = 'Closed', 1, 0) AS is_closed
FROM credits
