-- uses: credits
SELECT
    sk_id_curr,
    count(DISTINCT sk_id_bureau) FILTER (credit_active = 'Active') AS active_loan_count,
    sum(amt_credit_sum_debt) FILTER (credit_active = 'Active') AS active_debt,
    avg(amt_credit_sum) FILTER (credit_active = 'Active') AS active_credit_mean,
    max(amt_credit_max_overdue) FILTER (credit_active = 'Active') AS active_overdue_max
FROM credits
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
