WITH history(table_name, sk_id_curr) AS (
    SELECT 'bureau', sk_id_curr FROM bureau
    UNION ALL SELECT 'previous_application', sk_id_curr FROM previous_application
    UNION ALL SELECT 'pos_cash_balance', sk_id_curr FROM pos_cash_balance
    UNION ALL SELECT 'installments_payments', sk_id_curr FROM installments_payments)
SELECT table_name, sk_id_curr, count(*) AS row_estimate,
    sum(count(*)) OVER (PARTITION BY table_name)::BIGINT AS table_rows
FROM history
WHERE sk_id_curr IS NOT NULL
GROUP BY table_name, sk_id_curr
QUALIFY row_estimate * 1000 >= table_rows
