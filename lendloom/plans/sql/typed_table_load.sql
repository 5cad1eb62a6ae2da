-- uses: csv_rows
SELECT
    file_name,
    line_no,
    wholes['SK_ID_CURR'] AS sk_id_curr,
    wholes['SK_ID_BUREAU'] AS sk_id_bureau,
    texts['CREDIT_ACTIVE'] AS credit_active,
    numbers['DAYS_CREDIT'] AS days_credit,
    numbers['AMT_CREDIT_SUM'] AS amt_credit_sum,
    numbers['AMT_CREDIT_SUM_DEBT'] AS amt_credit_sum_debt,
    numbers['AMT_CREDIT_MAX_OVERDUE'] AS amt_credit_max_overdue
FROM csv_rows
WHERE source = 'bureau'
