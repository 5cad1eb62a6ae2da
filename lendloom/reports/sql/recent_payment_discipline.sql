-- uses: installments_features
SELECT sk_id_curr,
    coalesce(inst_recent_dpd_mean_90d, 0) AS recent_dpd_mean,
    coalesce(inst_recent_late_ratio_90d, 0) AS recent_late_ratio
FROM application LEFT JOIN installments_features USING (sk_id_curr)
