-- uses: missing_value_profile
SELECT table_name, column_name, row_count - null_count - nan_count AS filled_count,
    count(entry_no) AS entry_count, first(description ORDER BY entry_no) AS description
FROM missing_value_profile LEFT JOIN columns_description USING (table_name, column_name)
GROUP BY ALL
