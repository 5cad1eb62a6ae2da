-- uses: source_columns
-- One row per cell of the six sources; a column of an empty table has one row that is no cell.
WITH cells AS (
    SELECT 'application' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM application)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'bureau', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'bureau_balance', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau_balance)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'previous_application', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM previous_application)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'pos_cash_balance', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pos_cash_balance)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'installments_payments', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM installments_payments)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*))))
SELECT table_name, column_name, column_type, cells.table_name IS NOT NULL AS is_cell, text,
    if(column_type IN ('integer', 'bigint', 'double'), try_cast(text AS DOUBLE), NULL) AS number
FROM source_columns LEFT JOIN cells USING (table_name, column_name)
