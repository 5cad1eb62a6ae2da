-- uses: monthly_delay_levels, contract_months
WITH records AS (
    SELECT sk_id_curr, months_balance, sk_id_bureau, delay_level > 0 AS late
    FROM monthly_delay_levels JOIN bureau USING (sk_id_bureau)
    UNION ALL BY NAME
    SELECT sk_id_curr, months_balance, sk_id_prev, sk_dpd > 0 AS late
    FROM contract_months
    WHERE sk_id_prev IS NOT NULL)
SELECT
    sk_id_curr,
    months_balance,
    count(DISTINCT sk_id_bureau) AS outside_loans,
    count(DISTINCT sk_id_bureau) FILTER (late) AS outside_late_loans,
    count(DISTINCT sk_id_prev) AS own_contracts,
    count(DISTINCT sk_id_prev) FILTER (late) AS own_late_contracts,
    sum(if(bool_or(late), 1, 0)) OVER (
        PARTITION BY sk_id_curr ORDER BY months_balance RANGE 11 PRECEDING)::BIGINT
        AS late_months_12m
FROM records
WHERE sk_id_curr IS NOT NULL AND months_balance = floor(months_balance)
GROUP BY sk_id_curr, months_balance
