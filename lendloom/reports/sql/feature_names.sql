-- uses: wide_matrix
SELECT feature
FROM (SELECT count(COLUMNS(*)) FROM wide_matrix) UNPIVOT (filled FOR feature IN (
    COLUMNS(* EXCLUDE (sk_id_curr, target, name_contract_type, code_gender, amt_income_total))))
