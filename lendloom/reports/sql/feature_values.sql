-- uses: bureau_features, bureau_balance_features, bureau_rollup, previous_application_features
-- uses: pos_cash_features, installments_features
SELECT 'bureau_features' AS table_name, sk_id_curr AS key_value, feature, value
FROM bureau_features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE sk_id_curr)))
UNION ALL SELECT 'bureau_balance_features', *
FROM bureau_balance_features
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE sk_id_bureau)))
UNION ALL SELECT 'bureau_rollup', *
FROM bureau_rollup UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE sk_id_curr)))
UNION ALL SELECT 'previous_application_features', *
FROM previous_application_features
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE sk_id_curr)))
UNION ALL SELECT 'pos_cash_features', *
FROM pos_cash_features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE sk_id_curr)))
UNION ALL SELECT 'installments_features', *
FROM installments_features
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE sk_id_curr)))
