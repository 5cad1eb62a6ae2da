-- uses: csv_records
SELECT file_name, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS column_name,
    len(fields) AS width
FROM csv_records
WHERE is_header
