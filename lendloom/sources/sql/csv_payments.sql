-- uses: csv_rows
SELECT
    wholes['SK_ID_CURR'] AS sk_id_curr,
    wholes['SK_ID_PREV'] AS sk_id_prev,
    numbers['DAYS_INSTALMENT'] AS days_instalment,
    numbers['DAYS_ENTRY_PAYMENT'] AS days_entry_payment,
    numbers['AMT_INSTALMENT'] AS amt_instalment,
    numbers['AMT_PAYMENT'] AS amt_payment
FROM csv_rows
WHERE source = 'installments_payments'
