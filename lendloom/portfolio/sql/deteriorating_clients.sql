-- uses: installments_features, bureau_features
SELECT
    row_number() OVER (ORDER BY round(inst_dpd_trend, 9) DESC, sk_id_curr)::INT AS position,
    sk_id_curr, inst_dpd_trend, inst_recent_late_ratio_90d, inst_dpd_max,
    bureau_active_amt_credit_sum_debt_sum AS outside_debt
FROM application
JOIN installments_features USING (sk_id_curr)
LEFT JOIN bureau_features USING (sk_id_curr)
WHERE inst_recent_late_ratio_90d > 0 AND round(inst_dpd_trend, 9) > 0
QUALIFY position <= 100
