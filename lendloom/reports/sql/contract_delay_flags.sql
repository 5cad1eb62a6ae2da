-- uses: contract_months
SELECT * EXCLUDE (sk_id_prev, name_contract_status, received_at),
    if(sk_dpd > 0, 1, 0) AS is_late,
    if(sk_dpd > 30, 1, 0) AS is_severely_late,
    if(sk_dpd_def > 0, 1, 0) AS is_late_by_default_rules
FROM contract_months
