-- uses: earlier_applications, contract_months, days_past_due
WITH terms AS (
    SELECT sk_id_curr, sk_id_prev, max(if(name_contract_status = 'Approved', 1, 0)) AS approved,
        max(days_decision) AS days_decision, max(amt_credit) AS amt_credit
    FROM earlier_applications
    GROUP BY ALL),
months AS (
    SELECT sk_id_curr, sk_id_prev, count(*) AS pos_rows, max(sk_dpd) AS pos_dpd_max
    FROM contract_months
    GROUP BY ALL),
paid AS (
    SELECT sk_id_curr, sk_id_prev, count(*) AS inst_rows, max(dpd) AS inst_dpd_max,
        avg(if(dpd > 0, 1, 0)) AS inst_late_ratio, sum(amt_payment) AS amt_paid
    FROM days_past_due
    GROUP BY ALL)
SELECT * REPLACE (coalesce(pos_rows, 0) AS pos_rows, coalesce(inst_rows, 0) AS inst_rows)
FROM terms
FULL JOIN months USING (sk_id_curr, sk_id_prev)
FULL JOIN paid USING (sk_id_curr, sk_id_prev)
WHERE sk_id_curr IS NOT NULL AND sk_id_prev IS NOT NULL
