-- uses: monthly_delay_levels
SELECT
    sk_id_bureau,
    count(months_balance) AS bureau_balance_record_count,
    coalesce(min(months_balance), 0) AS bureau_balance_oldest_month,
    coalesce(max(months_balance), 0) AS bureau_balance_most_recent_month,
    coalesce(max(delay_level), 0) AS bureau_balance_dpd_max,
    coalesce(max(months_balance) - min(months_balance), 0) AS bureau_balance_month_span,
    coalesce(count(*) FILTER (delay_level > 0) / nullif(count(months_balance), 0), 0)
        AS bureau_balance_dpd_ratio,
    if(max(delay_level) > 0, 1, 0) AS bureau_balance_has_positive_dpd
FROM monthly_delay_levels
WHERE sk_id_bureau IS NOT NULL
GROUP BY sk_id_bureau
