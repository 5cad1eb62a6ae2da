-- uses: credits, bureau_balance_features, bureau_features
SELECT *
FROM (SELECT sk_id_curr, sk_id_bureau FROM credits)
LEFT JOIN bureau_balance_features USING (sk_id_bureau)
LEFT JOIN bureau_features USING (sk_id_curr)
