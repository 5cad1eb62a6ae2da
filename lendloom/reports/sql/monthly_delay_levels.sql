-- uses: credit_months
SELECT sk_id_bureau, months_balance, status,
    if(regexp_full_match(status, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
        try_cast(status AS DOUBLE), NULL) AS delay_level
FROM credit_months
