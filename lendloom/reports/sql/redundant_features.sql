-- uses: feature_target_screening, feature_correlation_matrix
WITH strengths AS (
    SELECT feature, round(coalesce(abs(2 * auc - 1), 0), 9) AS gini FROM feature_target_screening),
covers AS (
    SELECT weak.feature, strong.feature AS covered_by, correlation
    FROM feature_correlation_matrix
    JOIN strengths AS weak ON weak.feature IN (feature_a, feature_b)
    JOIN strengths AS strong ON strong.feature IN (feature_a, feature_b)
    WHERE abs(correlation) >= 0.95 AND (-strong.gini, strong.feature) < (-weak.gini, weak.feature)
    QUALIFY row_number() OVER (PARTITION BY weak.feature ORDER BY -strong.gini, strong.feature) = 1)
SELECT * FROM strengths LEFT JOIN covers USING (feature)
