-- uses: payments
WITH pieces AS (
    SELECT DISTINCT * EXCLUDE (received_at),
        if(days_entry_payment IS NULL, NULL, amt_payment) AS paid
    FROM payments
    WHERE sk_id_curr IS NOT NULL AND sk_id_prev IS NOT NULL AND num_instalment_number IS NOT NULL),
progress AS (
    SELECT *, paid IS NOT NULL AND sum(paid) OVER (instalment ORDER BY days_entry_payment)
        >= max(amt_instalment) OVER instalment - 0.005 AS covered
    FROM pieces
    WINDOW instalment AS (PARTITION BY sk_id_curr, sk_id_prev, num_instalment_number))
SELECT
    sk_id_curr, sk_id_prev, num_instalment_number,
    max(days_instalment) AS due_day,
    max(amt_instalment) AS amt_due,
    count(paid) AS payment_count,
    coalesce(sum(paid), 0) AS amt_paid,
    min(days_entry_payment) FILTER (covered) AS settled_day,
    if(settled_day < due_day, 0, settled_day - due_day) AS days_late
FROM progress
GROUP BY sk_id_curr, sk_id_prev, num_instalment_number
