-- uses: applications, bureau_features, bureau_rollup, previous_application_features
-- uses: pos_cash_features, installments_features
SELECT *
FROM (
    SELECT sk_id_curr, target, name_contract_type, code_gender, amt_income_total FROM applications)
LEFT JOIN bureau_features USING (sk_id_curr)
LEFT JOIN bureau_rollup USING (sk_id_curr)
LEFT JOIN previous_application_features USING (sk_id_curr)
LEFT JOIN pos_cash_features USING (sk_id_curr)
LEFT JOIN installments_features USING (sk_id_curr)
