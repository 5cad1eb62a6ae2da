-- uses: source_cells
SELECT
    table_name,
    column_name,
    replace(column_type, 'integer', 'int') AS source_type,
    count(value) AS value_count,
    min(value) AS min_value,
    max(value) AS max_value,
    CASE
        WHEN value_count = 0 THEN source_type
        WHEN source_type = 'double'
            THEN if(bool_and(try_cast(value AS FLOAT)::DOUBLE IS NOT DISTINCT FROM value),
                'float', 'double')
        WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
        WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
        WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
        ELSE 'bigint'
    END AS narrow_type
FROM (SELECT *, if(isnan(number), NULL, number) AS value FROM source_cells)
WHERE column_type IN ('integer', 'bigint', 'double')
GROUP BY table_name, column_name, column_type
