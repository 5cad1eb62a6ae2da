-- uses: earlier_applications
SELECT
    sk_id_curr,
    count(DISTINCT sk_id_prev) AS prev_app_count,
    count(*) FILTER (name_contract_status = 'Approved') AS prev_approved_count,
    count(*) FILTER (name_contract_status = 'Refused') AS prev_refused_count,
    coalesce(max(days_decision), 0) AS prev_days_decision_most_recent,
    coalesce(min(days_decision), 0) AS prev_days_decision_oldest,
    count(*) FILTER (days_decision > -365) AS prev_last_1y_app_count,
    coalesce(avg(amt_credit), 0) AS prev_amt_credit_mean,
    coalesce(max(amt_credit), 0) AS prev_amt_credit_max,
    coalesce(avg(amt_application), 0) AS prev_amt_application_mean,
    coalesce(avg(amt_annuity), 0) AS prev_amt_annuity_mean,
    coalesce(avg(cnt_payment), 0) AS prev_cnt_payment_mean,
    coalesce(max(cnt_payment), 0) AS prev_cnt_payment_max,
    avg(coalesce(amt_credit / nullif(amt_application, 0), 0))
        AS prev_credit_to_application_ratio_mean,
    coalesce(avg(amt_credit - amt_application), 0) AS prev_credit_minus_application_mean,
    coalesce(prev_approved_count / nullif(prev_app_count, 0), 0) AS prev_approval_ratio,
    coalesce(prev_refused_count / nullif(prev_app_count, 0), 0) AS prev_refused_ratio,
    if(prev_refused_count > 0, 1, 0) AS prev_has_refused_flag,
    coalesce(max(days_decision) - min(days_decision), 0) AS prev_days_decision_span
FROM earlier_applications
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
