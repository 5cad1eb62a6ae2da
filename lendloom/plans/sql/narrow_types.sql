-- uses: payments, column_range_profile
SELECT *, (
    SELECT string_agg(column_name || ':' || narrow_type, ',' ORDER BY list_position(
        (SELECT list(column_name) FROM (DESCRIBE installments_payments)), column_name))
    FROM column_range_profile
    WHERE table_name = 'installments_payments') AS stored_types
FROM payments
