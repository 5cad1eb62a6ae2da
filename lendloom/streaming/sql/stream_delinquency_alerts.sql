-- uses: payments
SELECT
    sk_id_curr,
    sk_id_prev,
    received_at AS alerted_at,
    days_instalment AS trigger_day,
    days_entry_payment - days_instalment AS trigger_dpd,
    max(trigger_dpd) OVER contract AS worst_dpd,
    received_at > decided_at AS after_decision
FROM payments LEFT JOIN application USING (sk_id_curr)
WHERE sk_id_curr IS NOT NULL AND sk_id_prev IS NOT NULL AND trigger_dpd > 30
WINDOW contract AS (PARTITION BY sk_id_curr, sk_id_prev)
QUALIFY row_number() OVER (contract ORDER BY received_at, days_instalment, trigger_dpd DESC) = 1
