-- uses: source_cells
SELECT
    table_name,
    column_name,
    count(*) FILTER (is_cell) AS row_count,
    row_count - count(text) AS null_count,
    count(*) FILTER (isnan(number)) AS nan_count,
    count(*) FILTER (number = 0) AS zero_count,
    (null_count + nan_count) / nullif(row_count, 0) AS missing_share,
    count(DISTINCT CASE WHEN isnan(number) THEN NULL WHEN number = 0 THEN '0' ELSE text END)
        AS distinct_count
FROM source_cells
GROUP BY table_name, column_name
