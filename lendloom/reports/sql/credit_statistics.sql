-- uses: credits
SELECT
    sk_id_curr,
    min(days_credit) AS days_credit_min,
    max(days_credit) AS days_credit_max,
    avg(days_credit) AS days_credit_mean,
    coalesce(sum(amt_credit_sum), 0) AS amt_credit_sum_sum,
    avg(amt_credit_sum) AS amt_credit_sum_mean,
    max(amt_credit_sum) AS amt_credit_sum_max,
    coalesce(sum(amt_credit_sum_debt), 0) AS amt_credit_sum_debt_sum,
    avg(amt_credit_sum_debt) AS amt_credit_sum_debt_mean,
    count(amt_credit_max_overdue) AS amt_credit_max_overdue_count,
    max(amt_credit_max_overdue) AS amt_credit_max_overdue_max
FROM credits
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
