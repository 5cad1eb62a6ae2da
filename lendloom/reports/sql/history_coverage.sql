SELECT
    EXISTS (FROM bureau h WHERE h.sk_id_curr = a.sk_id_curr) AS has_bureau,
    EXISTS (
        FROM bureau h SEMI JOIN bureau_balance USING (sk_id_bureau)
        WHERE h.sk_id_curr = a.sk_id_curr) AS has_balance,
    EXISTS (FROM previous_application h WHERE h.sk_id_curr = a.sk_id_curr) AS has_previous,
    EXISTS (FROM pos_cash_balance h WHERE h.sk_id_curr = a.sk_id_curr) AS has_pos,
    EXISTS (FROM installments_payments h WHERE h.sk_id_curr = a.sk_id_curr) AS has_installments,
    count(*) AS application_count,
    count(*) FILTER (target IN (0, 1)) AS labelled_count,
    count(*) FILTER (target = 1) AS default_count,
    avg(target) FILTER (target IN (0, 1)) AS default_rate
FROM application a
GROUP BY 1, 2, 3, 4, 5
