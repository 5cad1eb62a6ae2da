-- uses: csv_records, csv_columns
-- One row per readable line and header field, read as text and as either kind of number.
SELECT
    file_name, split_part(file_name, '/', 1) AS source, line_no, position, column_name,
    if(fields[position] IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None'),
        NULL, fields[position]) AS text,
    if(regexp_full_match(text, ' *[+-]?[0-9]+ *'), try_cast(text AS BIGINT), NULL) AS whole,
    if(regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
        try_cast(text AS DOUBLE), NULL) AS number
FROM csv_records JOIN csv_columns USING (file_name)
WHERE NOT is_header AND len(fields) <= width
