-- uses: days_past_due
SELECT
    sk_id_curr,
    window_days,
    count(*) FILTER (inside) AS row_count,
    coalesce(avg(dpd) FILTER (inside), 0) AS dpd_mean,
    coalesce(max(dpd) FILTER (inside), 0) AS dpd_max,
    coalesce(avg(if(dpd > 0, 1, 0)) FILTER (inside), 0) AS late_ratio,
    coalesce(avg(if(amt_payment + 1e-9 < amt_instalment, 1, 0)) FILTER (inside), 0)
        AS low_payment_ratio
FROM (
    SELECT *, days_instalment >= -window_days AS inside
    FROM (SELECT *, unnest([30, 90, 180, 365, 730]) AS window_days FROM days_past_due))
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr, window_days
