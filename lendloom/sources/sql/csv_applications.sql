-- uses: csv_rows
SELECT
    wholes['SK_ID_CURR'] AS sk_id_curr,
    try_cast(wholes['TARGET'] AS INT) AS target,
    texts['NAME_CONTRACT_TYPE'] AS name_contract_type,
    texts['CODE_GENDER'] AS code_gender,
    numbers['AMT_INCOME_TOTAL'] AS amt_income_total
FROM csv_rows
WHERE source = 'application' AND sk_id_curr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY file_name, line_no) = 1
