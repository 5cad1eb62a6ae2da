-- uses: csv_records, required_columns
WITH files AS (
    SELECT file_name, coalesce(any_value(fields) FILTER (is_header), []) AS header,
        count(*) - 1 AS data_lines
    FROM csv_records
    GROUP BY file_name)
SELECT
    file_name,
    source,
    bool_and(list_contains(header, column_name)) AS accepted,
    coalesce(string_agg(column_name, ',' ORDER BY column_name)
        FILTER (NOT list_contains(header, column_name)), '') AS missing_columns,
    data_lines
FROM files JOIN required_columns ON starts_with(file_name, source || '/')
GROUP BY file_name, source, data_lines
