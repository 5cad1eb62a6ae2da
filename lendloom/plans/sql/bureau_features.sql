-- uses: credits
SELECT
    sk_id_curr,
    count(DISTINCT sk_id_bureau) AS bureau_total_loan_count,
    count(*) FILTER (credit_active = 'Active') AS bureau_active_loan_count,
    count(*) FILTER (credit_active = 'Closed') AS bureau_closed_loan_count,
    coalesce(bureau_active_loan_count
        / nullif(bureau_active_loan_count + bureau_closed_loan_count, 0), 0)
        AS bureau_active_loan_ratio,
    coalesce(max(days_credit), 0) AS bureau_days_credit_most_recent,
    coalesce(min(days_credit), 0) AS bureau_days_credit_oldest,
    coalesce(max(days_credit) - min(days_credit), 0) AS bureau_days_credit_span,
    count(*) FILTER (amt_credit_max_overdue > 0) / count(*) AS bureau_overdue_loan_ratio,
    coalesce(sum(amt_credit_sum_debt) FILTER (credit_active = 'Active'), 0)
        AS bureau_active_amt_credit_sum_debt_sum,
    coalesce(sum(amt_credit_sum) FILTER (credit_active = 'Active'), 0)
        AS bureau_active_amt_credit_sum_sum,
    coalesce(bureau_active_amt_credit_sum_debt_sum / nullif(bureau_active_amt_credit_sum_sum, 0), 0)
        AS bureau_active_debt_ratio,
    coalesce(max(amt_credit_max_overdue) FILTER (credit_active = 'Active'), 0)
        AS bureau_active_amt_credit_max_overdue_max,
    count(DISTINCT sk_id_bureau) FILTER (days_credit > -365) AS bureau_recent_1y_loan_count
FROM credits
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
