-- uses: applications, bureau_features, earlier_applications, contract_months
WITH remaining AS (
    SELECT sk_id_curr, sk_id_prev, first(cnt_instalment_future
        ORDER BY months_balance DESC, received_at DESC, cnt_instalment_future DESC) AS payments_left
    FROM contract_months
    WHERE months_balance IS NOT NULL AND cnt_instalment_future IS NOT NULL
    GROUP BY ALL),
annuities AS (
    SELECT sk_id_curr, sk_id_prev, max(amt_annuity) AS annuity
    FROM earlier_applications
    GROUP BY ALL),
own AS (
    SELECT sk_id_curr, sum(payments_left * annuity) AS debt
    FROM remaining JOIN annuities USING (sk_id_curr, sk_id_prev)
    GROUP BY sk_id_curr)
SELECT
    sk_id_curr,
    coalesce(bureau_active_amt_credit_sum_debt_sum, 0) AS outside_debt,
    coalesce(debt, 0) AS own_debt,
    outside_debt + own_debt + coalesce(amt_credit, 0) AS total_exposure,
    if(amt_income_total > 0, total_exposure / amt_income_total, NULL) AS exposure_to_income
FROM applications LEFT JOIN bureau_features USING (sk_id_curr) LEFT JOIN own USING (sk_id_curr)
