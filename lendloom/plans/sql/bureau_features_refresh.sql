-- uses: bureau_corrections_merge as credits, bureau_features
WITH touched AS (
    SELECT sk_id_curr FROM bureau SEMI JOIN winning_corrections USING (sk_id_bureau)
    UNION SELECT sk_id_curr FROM winning_corrections WHERE change_type = 'upsert')
SELECT bureau_features.*, touched.sk_id_curr IS NOT NULL AS refreshed
FROM bureau_features LEFT JOIN touched USING (sk_id_curr)
