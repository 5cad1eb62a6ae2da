-- uses: feature_values
SELECT table_name, dense_rank() OVER (PARTITION BY table_name ORDER BY key_value)::INT AS position,
    key_value, feature, value
FROM feature_values
QUALIFY position <= 5
