-- uses: screened_values, feature_names
WITH cells AS (
    SELECT sk_id_curr::VARCHAR AS id, feature, value FROM screened_values
    UNION ALL SELECT sk_id_curr, 'target', target FROM application
    -- A row of nulls makes every pair appear, even without applications.
    UNION ALL SELECT 'nobody', feature, NULL FROM feature_names
    UNION ALL SELECT 'nobody', 'target', NULL),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
        if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells AS a JOIN cells AS b ON a.id = b.id AND a.feature < b.feature)
SELECT feature_a, feature_b, count(x) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY feature_a, feature_b
