-- uses: csv_columns, csv_cells
SELECT
    file_name,
    position,
    column_name,
    CASE
        WHEN count(line_no) = 0 THEN 'string'
        WHEN count(whole) = count(line_no) THEN 'bigint'
        WHEN count(number) = count(text) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(line_no) AS record_count,
    count(line_no) - count(text) AS null_count
FROM csv_columns LEFT JOIN csv_cells USING (file_name, position, column_name)
GROUP BY file_name, position, column_name
