-- uses: credits, credit_months, earlier_applications, contract_months, payments
WITH history AS (
    SELECT 'bureau' AS table_name, sk_id_bureau AS id, 0::DOUBLE AS step, * FROM credits
    UNION ALL BY NAME
    SELECT 'bureau_balance' AS table_name, sk_id_bureau AS id, months_balance AS step, *
    FROM credit_months
    UNION ALL BY NAME
    SELECT 'previous_application' AS table_name, sk_id_prev AS id, 0 AS step, *
    FROM earlier_applications
    UNION ALL BY NAME
    SELECT 'pos_cash_balance' AS table_name, sk_id_prev AS id, months_balance AS step, *
    FROM contract_months
    UNION ALL BY NAME
    SELECT 'installments_payments' AS table_name, sk_id_prev AS id, num_instalment_number AS step, *
    FROM payments),
contents AS (SELECT * EXCLUDE (received_at), count(*) AS copies FROM history GROUP BY ALL),
per_key AS (
    SELECT table_name, id IS NOT NULL AND step IS NOT NULL AS has_key, sum(copies) AS n,
        count(*) AS variants
    FROM contents
    GROUP BY table_name, id, step)
SELECT
    table_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (NOT has_key), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (has_key) AS key_count,
    count(*) FILTER (has_key AND n > 1) AS repeated_keys,
    count(*) FILTER (has_key AND variants > 1) AS conflicting_keys,
    coalesce(sum(n - variants) FILTER (has_key), 0)::BIGINT AS resent_rows
FROM (VALUES ('bureau'), ('bureau_balance'), ('previous_application'), ('pos_cash_balance'),
    ('installments_payments')) AS names(table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
