-- uses: client_feature_matrix
SELECT sk_id_curr, target, feature, round(value, 9) AS value FROM client_feature_matrix
