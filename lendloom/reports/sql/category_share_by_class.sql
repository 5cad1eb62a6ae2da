WITH categories AS (
    SELECT 'name_contract_type' AS attribute, target, name_contract_type AS category
    FROM application
    UNION ALL SELECT 'code_gender', target, code_gender FROM application),
counts AS (
    SELECT *, count(*) AS application_count,
        sum(count(*)) OVER (PARTITION BY attribute, target)::BIGINT AS class_total
    FROM categories
    GROUP BY attribute, target, category)
SELECT *, 100 * application_count / class_total AS percent, (
    SELECT description FROM columns_description
    WHERE table_name = 'application' AND column_name = attribute
    ORDER BY entry_no LIMIT 1) AS description
FROM counts
WHERE target IS NOT NULL AND category IS NOT NULL
