SELECT 'application' AS table_name, column_name, lower(column_type) AS column_type
FROM (DESCRIBE application)
UNION ALL SELECT 'bureau', column_name, lower(column_type) FROM (DESCRIBE bureau)
UNION ALL SELECT 'bureau_balance', column_name, lower(column_type) FROM (DESCRIBE bureau_balance)
UNION ALL SELECT 'previous_application', column_name, lower(column_type)
FROM (DESCRIBE previous_application)
UNION ALL SELECT 'pos_cash_balance', column_name, lower(column_type)
FROM (DESCRIBE pos_cash_balance)
UNION ALL SELECT 'installments_payments', column_name, lower(column_type)
FROM (DESCRIBE installments_payments)
