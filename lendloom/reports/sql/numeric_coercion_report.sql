-- uses: csv_bound_cells, required_columns
WITH fields AS (
    SELECT source, column_name, text,
        count(*) OVER (PARTITION BY source, column_name, text) AS frequency,
        CASE
            WHEN column_name = 'TARGET' THEN try_cast(whole AS INT)
            WHEN starts_with(column_name, 'SK_ID') THEN whole
            ELSE number
        END AS parsed
    FROM csv_bound_cells JOIN required_columns USING (source, column_name)
    WHERE column_name NOT IN
        ('NAME_CONTRACT_TYPE', 'CODE_GENDER', 'CREDIT_ACTIVE', 'NAME_CONTRACT_STATUS'))
SELECT
    source,
    column_name,
    count(*) - count(text) AS missing_count,
    count(parsed) AS parsed_count,
    count(text) - count(parsed) AS coerced_count,
    first(text ORDER BY frequency DESC, text) FILTER (text IS NOT NULL AND parsed IS NULL)
        AS top_coerced_text
FROM fields
GROUP BY source, column_name
