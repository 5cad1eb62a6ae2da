-- uses: csv_rows
SELECT
    file_name,
    line_no,
    wholes['SK_ID_CURR'] AS sk_id_curr,
    wholes['SK_ID_PREV'] AS sk_id_prev,
    numbers['MONTHS_BALANCE'] AS months_balance,
    numbers['SK_DPD'] AS sk_dpd,
    numbers['SK_DPD_DEF'] AS sk_dpd_def,
    numbers['CNT_INSTALMENT'] AS cnt_instalment,
    numbers['CNT_INSTALMENT_FUTURE'] AS cnt_instalment_future,
    texts['NAME_CONTRACT_STATUS'] AS name_contract_status
FROM csv_rows
WHERE source = 'pos_cash_balance'
