-- uses: client_feature_matrix, client_feature_card
SELECT sk_id_curr, decided_at, coalesce(blocks, 0)::INT AS block_count, feature, value
FROM client_feature_matrix
JOIN application USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, count(DISTINCT block) AS blocks FROM client_feature_card GROUP BY sk_id_curr)
    USING (sk_id_curr)
