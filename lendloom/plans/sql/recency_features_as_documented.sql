-- uses: pos_cash_features, bureau_rollup, recent_late_months, recent_delay_flags
SELECT
    sk_id_curr,
    pos_recent_1y_dpd_ratio,
    if(pos_record_count = 0, 0, recent_late_count / pos_record_count) AS pos_recent_12m_dpd_ratio,
    has_recent_dpd,
    has_recent_dpd_3m
FROM application
LEFT JOIN pos_cash_features USING (sk_id_curr)
LEFT JOIN recent_late_months USING (sk_id_curr)
LEFT JOIN bureau_rollup USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, max(is_recent_and_late) AS has_recent_dpd_3m
    FROM recent_delay_flags
    GROUP BY sk_id_curr) USING (sk_id_curr)
