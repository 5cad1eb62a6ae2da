-- uses: loan_level_join
SELECT
    sk_id_curr,
    count(sk_id_bureau) AS sk_id_bureau_count,
    max(bureau_balance_dpd_max) AS bureau_balance_dpd_max_max,
    avg(bureau_balance_dpd_max) AS bureau_balance_dpd_max_mean,
    avg(bureau_balance_dpd_ratio) AS bureau_balance_dpd_ratio_mean,
    max(bureau_balance_dpd_ratio) AS bureau_balance_dpd_ratio_max,
    coalesce(sum(bureau_balance_has_positive_dpd), 0)::BIGINT
        AS bureau_balance_has_positive_dpd_sum,
    avg(bureau_balance_has_positive_dpd) AS bureau_balance_has_positive_dpd_mean,
    avg(bureau_balance_month_span) AS bureau_balance_month_span_mean,
    max(bureau_balance_month_span) AS bureau_balance_month_span_max,
    max(bureau_days_credit_most_recent) AS bureau_days_credit_most_recent_max,
    min(bureau_days_credit_most_recent) AS bureau_days_credit_most_recent_min,
    max(bureau_balance_oldest_month) AS bureau_balance_oldest_month_max,
    min(bureau_balance_oldest_month) AS bureau_balance_oldest_month_min,
    max(bureau_balance_most_recent_month) AS bureau_balance_most_recent_month_max,
    min(bureau_balance_most_recent_month) AS bureau_balance_most_recent_month_min,
    sum(bureau_balance_dpd_ratio * bureau_balance_month_span)
        / nullif(sum(bureau_balance_month_span), 0) AS bureau_balance_dpd_ratio_weighted_mean,
    max(if(bureau_days_credit_most_recent >= -3 AND bureau_balance_dpd_max > 0, 1, 0))
        AS has_recent_dpd
FROM loan_level_join
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
