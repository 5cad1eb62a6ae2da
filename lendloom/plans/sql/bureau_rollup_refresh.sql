-- uses: bureau_rollup
WITH arrivals AS (
    SELECT sk_id_curr, max(greatest(received_at, last_month_at)) AS last_at
    FROM bureau LEFT JOIN (
        SELECT sk_id_bureau, max(received_at) AS last_month_at FROM bureau_balance GROUP BY ALL)
        USING (sk_id_bureau)
    GROUP BY sk_id_curr)
SELECT bureau_rollup.*,
    CASE WHEN last_at < '2025-01-01' THEN 1 WHEN last_at < '2025-10-01' THEN 2 ELSE 3 END
        AS last_delivery
FROM bureau_rollup JOIN arrivals USING (sk_id_curr)
