-- uses: installments_features
SELECT *
FROM (
    SELECT sk_id_curr, count(*) AS row_count, max(received_at) AS last_received_at
    FROM installments_payments
    GROUP BY sk_id_curr)
JOIN installments_features USING (sk_id_curr)
