-- uses: contract_months
SELECT
    sk_id_curr,
    count(months_balance) AS pos_record_count,
    coalesce(min(months_balance), 0) AS pos_months_oldest,
    coalesce(max(months_balance), 0) AS pos_months_most_recent,
    coalesce(max(sk_dpd), 0) AS pos_dpd_max,
    coalesce(avg(sk_dpd), 0) AS pos_dpd_mean,
    coalesce(max(sk_dpd_def), 0) AS pos_dpd_def_max,
    avg(coalesce((cnt_instalment - cnt_instalment_future) / nullif(cnt_instalment, 0), 0))
        AS pos_installment_progress_mean,
    coalesce(max(months_balance) - min(months_balance), 0) AS pos_month_span,
    coalesce(count(*) FILTER (sk_dpd > 0) / nullif(pos_record_count, 0), 0) AS pos_dpd_ratio,
    coalesce(count(*) FILTER (sk_dpd_def > 0) / nullif(pos_record_count, 0), 0)
        AS pos_dpd_def_ratio,
    coalesce(count(*) FILTER (sk_dpd > 0 AND months_balance > -365)
        / nullif(pos_record_count, 0), 0) AS pos_recent_1y_dpd_ratio,
    max(if(sk_dpd > 0, 1, 0)) AS pos_has_dpd_flag
FROM contract_months
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
