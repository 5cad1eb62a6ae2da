-- uses: csv_columns, csv_cells, required_columns
WITH names AS (
    SELECT split_part(file_name, '/', 1) AS source, file_name, min(position) AS position,
        translate(column_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name
    FROM csv_columns
    WHERE column_name != '' AND source IN (SELECT source FROM required_columns)
    GROUP BY ALL
), cells AS (
    SELECT names.source, name, text, whole, number
    FROM names LEFT JOIN csv_cells USING (file_name, position)
), types AS (
    SELECT source, name, CASE
        WHEN (source, name) NOT IN (SELECT (source, column_name) FROM required_columns) THEN CASE
            WHEN count(text) = 0 THEN 'string'
            WHEN count(whole) = count(text) THEN 'bigint'
            WHEN count(number) = count(text) THEN 'double'
            ELSE 'string' END
        WHEN name LIKE 'SK_ID_%' OR name = 'TARGET' THEN 'bigint'
        WHEN name LIKE 'NAME_%' OR name IN ('CODE_GENDER', 'CREDIT_ACTIVE', 'STATUS') THEN 'string'
        ELSE 'double' END AS loaded_type
    FROM cells
    GROUP BY source, name
), typed AS (
    SELECT *, CASE loaded_type WHEN 'bigint' THEN whole::DOUBLE WHEN 'double' THEN number END AS value
    FROM cells JOIN types USING (source, name)
), sizes AS (
    SELECT source, count(DISTINCT (file_name, line_no)) AS lines FROM csv_cells GROUP BY source
)
SELECT
    source,
    name AS column_name,
    loaded_type,
    CASE
        WHEN count(value) = 0 THEN loaded_type
        WHEN loaded_type = 'double'
            THEN if(bool_and(try_cast(value AS FLOAT)::DOUBLE IS NOT DISTINCT FROM value),
                'float', 'double')
        WHEN min(value) > -128 AND max(value) < 127 THEN 'tinyint'
        WHEN min(value) > -32768 AND max(value) < 32767 THEN 'smallint'
        WHEN min(value) > -2147483648 AND max(value) < 2147483647 THEN 'int'
        ELSE 'bigint'
    END AS stored_type,
    coalesce(lines, 0) AS row_count,
    row_count - if(loaded_type = 'string', count(text), count(value)) AS null_count,
    min(value) AS min_value,
    max(value) AS max_value,
    if(loaded_type = 'string', coalesce(sum(length(text)), 0)::BIGINT, NULL) AS text_length
FROM typed LEFT JOIN sizes USING (source)
GROUP BY source, name, loaded_type, lines
