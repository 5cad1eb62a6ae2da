-- uses: bureau_features, bureau_rollup
SELECT * FROM bureau_features LEFT JOIN bureau_rollup USING (sk_id_curr)
