-- uses: credit_months
WITH reports AS (
    SELECT *,
        if(regexp_full_match(status, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
            try_cast(status AS DOUBLE), NULL) AS level,
        CASE WHEN level IN (0, 1, 2, 3, 4, 5) THEN level::INT::VARCHAR
            WHEN status = 'C' THEN 'C' ELSE 'X' END AS state
    FROM credit_months
    WHERE sk_id_bureau IS NOT NULL AND months_balance = floor(months_balance))
SELECT sk_id_bureau, months_balance, first(state ORDER BY received_at DESC, state DESC) AS state
FROM reports
GROUP BY sk_id_bureau, months_balance
