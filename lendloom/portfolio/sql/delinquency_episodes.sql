-- uses: contract_months
WITH months AS (
    SELECT sk_id_curr, sk_id_prev, months_balance AS month, max(sk_dpd) AS delay
    FROM contract_months
    WHERE sk_id_curr IS NOT NULL AND sk_id_prev IS NOT NULL AND sk_dpd IS NOT NULL
        AND months_balance = floor(months_balance)
    GROUP BY ALL),
runs AS (
    SELECT sk_id_curr, sk_id_prev, min(month) AS start_month, max(month) AS end_month,
        count(*) AS month_count, max(delay) AS dpd_max
    FROM (
        SELECT *, month - row_number() OVER (PARTITION BY sk_id_curr, sk_id_prev ORDER BY month)
            AS run
        FROM months
        WHERE delay > 0)
    GROUP BY sk_id_curr, sk_id_prev, run)
SELECT
    sk_id_curr,
    sk_id_prev,
    row_number() OVER (PARTITION BY sk_id_curr, sk_id_prev ORDER BY start_month)::INT AS episode_no,
    start_month, end_month, month_count, dpd_max,
    (SELECT CASE WHEN count(*) = 0 THEN 'open' WHEN min(month - end_month) = 1 THEN 'cured'
            ELSE 'gap' END
        FROM months AS m
        WHERE m.sk_id_curr = runs.sk_id_curr AND m.sk_id_prev = runs.sk_id_prev
            AND month > end_month) AS outcome
FROM runs
