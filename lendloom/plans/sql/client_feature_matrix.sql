-- uses: wide_matrix
SELECT *
FROM wide_matrix UNPIVOT INCLUDE NULLS (value FOR feature IN (
    COLUMNS(* EXCLUDE (sk_id_curr, target, name_contract_type, code_gender, amt_income_total))))
