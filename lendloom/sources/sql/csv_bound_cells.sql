-- uses: csv_cells, required_columns_check
-- The cells of accepted files; of two columns with one name, the first counts.
SELECT *
FROM csv_cells
WHERE file_name IN (SELECT file_name FROM required_columns_check WHERE accepted)
QUALIFY position = min(position) OVER (PARTITION BY file_name, column_name)
