-- uses: bureau_balance_features
SELECT sk_id_bureau, bureau_balance_month_span AS weight, bureau_balance_dpd_ratio AS dpd_ratio,
    dpd_ratio * weight AS weighted_dpd
FROM bureau_balance_features
