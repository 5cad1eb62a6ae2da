-- uses: bureau_rollup
SELECT sk_id_curr, bureau_balance_dpd_ratio_weighted_mean AS weighted_dpd_ratio FROM bureau_rollup
