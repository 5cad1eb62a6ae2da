-- uses: contract_repayment_features
SELECT
    sk_id_curr,
    count(*) AS contract_count,
    count(*) FILTER (inst_rows > 0) AS serviced_count,
    count(*) FILTER (inst_dpd_max > 0 OR pos_dpd_max > 0) AS late_contract_count,
    avg(inst_late_ratio) AS late_ratio_mean,
    max(inst_late_ratio) AS late_ratio_max,
    sum(inst_late_ratio * amt_credit) FILTER (inst_rows > 0 AND amt_credit > 0)
        / sum(amt_credit) FILTER (inst_rows > 0 AND amt_credit > 0) AS late_ratio_weighted_mean,
    first(sk_id_prev ORDER BY days_decision DESC, sk_id_prev DESC)
        FILTER (inst_rows > 0 AND days_decision IS NOT NULL) AS latest_sk_id_prev,
    first(inst_late_ratio ORDER BY days_decision DESC, sk_id_prev DESC)
        FILTER (inst_rows > 0 AND days_decision IS NOT NULL) AS latest_late_ratio
FROM contract_repayment_features
GROUP BY sk_id_curr
