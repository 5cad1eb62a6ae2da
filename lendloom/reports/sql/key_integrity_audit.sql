WITH links(child_table, key_column, parent_table) AS (VALUES
    ('bureau', 'sk_id_curr', 'application'),
    ('previous_application', 'sk_id_curr', 'application'),
    ('pos_cash_balance', 'sk_id_curr', 'application'),
    ('installments_payments', 'sk_id_curr', 'application'),
    ('bureau_balance', 'sk_id_bureau', 'bureau'),
    ('pos_cash_balance', 'sk_id_prev', 'previous_application'),
    ('installments_payments', 'sk_id_prev', 'previous_application')),
ids(table_name, key_column, id) AS (
    SELECT 'application', 'sk_id_curr', sk_id_curr FROM application
    UNION ALL SELECT 'bureau', 'sk_id_curr', sk_id_curr FROM bureau
    UNION ALL SELECT 'bureau', 'sk_id_bureau', sk_id_bureau FROM bureau
    UNION ALL SELECT 'bureau_balance', 'sk_id_bureau', sk_id_bureau FROM bureau_balance
    UNION ALL SELECT 'previous_application', 'sk_id_curr', sk_id_curr FROM previous_application
    UNION ALL SELECT 'previous_application', 'sk_id_prev', sk_id_prev FROM previous_application
    UNION ALL SELECT 'pos_cash_balance', 'sk_id_curr', sk_id_curr FROM pos_cash_balance
    UNION ALL SELECT 'pos_cash_balance', 'sk_id_prev', sk_id_prev FROM pos_cash_balance
    UNION ALL SELECT 'installments_payments', 'sk_id_curr', sk_id_curr FROM installments_payments
    UNION ALL SELECT 'installments_payments', 'sk_id_prev', sk_id_prev FROM installments_payments),
per_id AS (
    SELECT links.*, id, count(*) FILTER (table_name = child_table) AS children,
        count(*) FILTER (table_name = parent_table) AS parents
    FROM links LEFT JOIN ids USING (key_column)
    GROUP BY ALL)
SELECT
    child_table, key_column, parent_table,
    sum(children)::BIGINT AS child_rows,
    sum(if(id IS NULL, children, 0))::BIGINT AS null_key_rows,
    sum(if(id IS NOT NULL AND parents = 0, children, 0))::BIGINT AS orphan_rows,
    count(id) FILTER (parents = 0 AND children > 0) AS orphan_keys,
    sum(if(id IS NOT NULL AND parents > 1, children, 0))::BIGINT AS ambiguous_rows,
    count(id) FILTER (parents > 0 AND children = 0) AS childless_keys
FROM per_id
GROUP BY ALL
