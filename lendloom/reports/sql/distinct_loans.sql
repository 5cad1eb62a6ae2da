SELECT sk_id_curr, count(DISTINCT sk_id_bureau) AS loan_count
FROM bureau
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
