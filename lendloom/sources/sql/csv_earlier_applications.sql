-- uses: csv_rows
SELECT
    wholes['SK_ID_CURR'] AS sk_id_curr,
    wholes['SK_ID_PREV'] AS sk_id_prev,
    texts['NAME_CONTRACT_STATUS'] AS name_contract_status,
    numbers['DAYS_DECISION'] AS days_decision,
    numbers['AMT_APPLICATION'] AS amt_application,
    numbers['AMT_CREDIT'] AS amt_credit,
    numbers['AMT_ANNUITY'] AS amt_annuity,
    numbers['CNT_PAYMENT'] AS cnt_payment
FROM csv_rows
WHERE source = 'previous_application'
