-- uses: wide_matrix
WITH stored_rows AS (
    SELECT 'bureau_features' AS table_name, sk_id_curr AS id, [*COLUMNS(*)]::DOUBLE[] AS cells
    FROM bureau_features
    UNION ALL SELECT 'bureau_balance_features', sk_id_bureau, [*COLUMNS(*)]
    FROM bureau_balance_features
    UNION ALL SELECT 'loan_level_join', sk_id_curr, [*COLUMNS(*)] FROM loan_level_join
    UNION ALL SELECT 'bureau_rollup', sk_id_curr, [*COLUMNS(*)] FROM bureau_rollup
    UNION ALL SELECT 'previous_application_features', sk_id_curr, [*COLUMNS(*)]
    FROM previous_application_features
    UNION ALL SELECT 'pos_cash_features', sk_id_curr, [*COLUMNS(*)] FROM pos_cash_features
    UNION ALL SELECT 'installments_features', sk_id_curr, [*COLUMNS(*)] FROM installments_features
    UNION ALL SELECT 'client_feature_matrix', sk_id_curr, [*COLUMNS(*)]
    FROM (
        SELECT * REPLACE (
            len(name_contract_type) AS name_contract_type, len(code_gender) AS code_gender)
        FROM wide_matrix))
SELECT table_name, count(cells) AS row_count, column_count, count(DISTINCT id) AS key_count,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM (VALUES
    ('bureau_features', 14), ('bureau_balance_features', 8), ('loan_level_join', 22),
    ('bureau_rollup', 18), ('previous_application_features', 19), ('pos_cash_features', 13),
    ('installments_features', 11), ('client_feature_matrix', 75)) AS t(table_name, column_count)
LEFT JOIN stored_rows USING (table_name)
GROUP BY table_name, column_count
