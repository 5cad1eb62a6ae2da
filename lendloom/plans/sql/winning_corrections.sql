SELECT * REPLACE (
    if(isnan(days_credit), NULL, days_credit) AS days_credit,
    if(isnan(amt_credit_sum), NULL, amt_credit_sum) AS amt_credit_sum,
    if(isnan(amt_credit_sum_debt), NULL, amt_credit_sum_debt) AS amt_credit_sum_debt,
    if(isnan(amt_credit_max_overdue), NULL, amt_credit_max_overdue) AS amt_credit_max_overdue)
FROM bureau_corrections
WHERE sk_id_bureau IS NOT NULL AND change_type IN ('upsert', 'delete')
QUALIFY row_number() OVER (
    PARTITION BY sk_id_bureau ORDER BY issued_at DESC, correction_id DESC) = 1
