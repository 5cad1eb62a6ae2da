-- uses: credits
SELECT sk_id_curr, min(days_credit) AS first_opened, max(days_credit) AS last_opened
FROM credits
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
