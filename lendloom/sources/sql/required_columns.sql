SELECT source, unnest(string_split(names, ' ')) AS column_name
FROM (VALUES
    ('application', 'SK_ID_CURR TARGET NAME_CONTRACT_TYPE CODE_GENDER AMT_INCOME_TOTAL'),
    ('bureau', 'SK_ID_CURR SK_ID_BUREAU CREDIT_ACTIVE DAYS_CREDIT AMT_CREDIT_SUM '
        || 'AMT_CREDIT_SUM_DEBT AMT_CREDIT_MAX_OVERDUE'),
    ('bureau_balance', 'SK_ID_BUREAU MONTHS_BALANCE STATUS'),
    ('previous_application', 'SK_ID_CURR SK_ID_PREV NAME_CONTRACT_STATUS DAYS_DECISION '
        || 'AMT_APPLICATION AMT_CREDIT AMT_ANNUITY CNT_PAYMENT'),
    ('pos_cash_balance', 'SK_ID_CURR MONTHS_BALANCE SK_DPD SK_DPD_DEF CNT_INSTALMENT '
        || 'CNT_INSTALMENT_FUTURE'),
    ('installments_payments', 'SK_ID_CURR SK_ID_PREV DAYS_INSTALMENT DAYS_ENTRY_PAYMENT '
        || 'AMT_INSTALMENT AMT_PAYMENT')) AS lists(source, names)
