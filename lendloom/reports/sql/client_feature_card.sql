-- uses: feature_values
SELECT key_value AS sk_id_curr, table_name AS block, feature, value
FROM feature_values
WHERE table_name != 'bureau_balance_features'
