-- uses: credit_months
SELECT sk_id_bureau, months_balance, status, received_at,
    count(DISTINCT months_balance) OVER loan AS reported_months
FROM credit_months
WHERE sk_id_bureau IS NOT NULL AND months_balance IS NOT NULL
WINDOW loan AS (PARTITION BY sk_id_bureau)
QUALIFY row_number() OVER (
    loan ORDER BY months_balance DESC, received_at DESC, status DESC NULLS LAST) = 1
