-- uses: days_past_due
WITH rated AS (
    SELECT *, amt_payment / (nullif(amt_instalment, 0) + 1e-9) AS signed_ratio,
        if(signed_ratio < 0, 0, signed_ratio) AS ratio
    FROM days_past_due)
SELECT
    sk_id_curr,
    coalesce(avg(dpd), 0) AS inst_dpd_mean,
    coalesce(max(dpd), 0) AS inst_dpd_max,
    avg(if(dpd > 0, 1, 0)) AS inst_late_ratio,
    avg(if(dpd > 30, 1, 0)) AS inst_dpd_30_ratio,
    coalesce(avg(ratio), 0) AS inst_payment_ratio_mean,
    coalesce(min(ratio), 0) AS inst_payment_ratio_min,
    avg(if(amt_payment + 1e-9 < amt_instalment, 1, 0)) AS inst_low_payment_ratio,
    coalesce(avg(dpd) FILTER (days_instalment >= -90), 0) AS inst_recent_dpd_mean_90d,
    coalesce(avg(if(dpd > 0, 1, 0)) FILTER (days_instalment >= -90), 0)
        AS inst_recent_late_ratio_90d,
    if(count(DISTINCT days_instalment) FILTER (dpd IS NOT NULL) > 1
            AND abs(regr_slope(dpd, days_instalment)) >= 1e-12,
        regr_slope(dpd, days_instalment), 0) AS inst_dpd_trend
FROM rated
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
