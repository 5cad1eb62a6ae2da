-- uses: credits
SELECT application.sk_id_curr, decided_at, sk_id_bureau, credit_active, amt_credit_sum_debt,
    received_at
FROM application
LEFT JOIN credits ON credits.sk_id_curr = application.sk_id_curr
    AND received_at BETWEEN decided_at - INTERVAL 24 HOURS AND decided_at
WHERE decided_at IS NOT NULL
