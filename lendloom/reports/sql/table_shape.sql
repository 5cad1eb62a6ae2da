-- uses: source_columns, source_cells
SELECT table_name, row_count, column_count, column_names, distinct_keys
FROM (
    SELECT table_name, count(*)::INT AS column_count, string_agg(column_name, ',') AS column_names,
        first(column_name) AS column_name
    FROM source_columns
    GROUP BY table_name)
JOIN (
    SELECT table_name, column_name, count(*) FILTER (is_cell) AS row_count,
        count(DISTINCT text) AS distinct_keys
    FROM source_cells
    GROUP BY table_name, column_name) USING (table_name, column_name)
