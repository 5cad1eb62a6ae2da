-- uses: credits, credit_months, earlier_applications, contract_months, payments
WITH history(sk_id_curr, table_name, received_at, future) AS (
    SELECT sk_id_curr, 'bureau', received_at, days_credit > 0 FROM credits
    UNION ALL SELECT sk_id_curr, 'bureau_balance', received_at, months_balance > 0
    FROM credit_months
    JOIN (SELECT DISTINCT sk_id_curr, sk_id_bureau FROM credits) USING (sk_id_bureau)
    UNION ALL SELECT sk_id_curr, 'previous_application', received_at, days_decision > 0
    FROM earlier_applications
    UNION ALL SELECT sk_id_curr, 'pos_cash_balance', received_at, months_balance > 0
    FROM contract_months
    UNION ALL SELECT sk_id_curr, 'installments_payments', received_at,
        days_instalment > 0 OR days_entry_payment > 0
    FROM payments)
SELECT sk_id_curr, table_name, count(*) AS row_count,
    count(*) FILTER (future) AS future_rows,
    count(*) FILTER (received_at > decided_at) AS late_rows,
    count(*) FILTER (future OR received_at > decided_at) AS leaking_rows
FROM history JOIN application USING (sk_id_curr)
GROUP BY sk_id_curr, table_name
HAVING leaking_rows > 0
