-- uses: credits, bureau_balance_features
SELECT *, days_credit AS bureau_days_credit_most_recent
FROM credits LEFT JOIN bureau_balance_features USING (sk_id_bureau)
