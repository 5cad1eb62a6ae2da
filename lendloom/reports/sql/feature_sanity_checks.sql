-- uses: feature_values
SELECT *,
    CASE
        WHEN feature IN ('bureau_active_debt_ratio', 'bureau_balance_dpd_ratio',
                'bureau_balance_dpd_ratio_weighted_mean', 'prev_approval_ratio',
                'prev_refused_ratio', 'pos_dpd_ratio', 'pos_dpd_def_ratio',
                'pos_installment_progress_mean')
            THEN CASE WHEN value < -1e-9 THEN 'below_zero'
                WHEN value > 1 + 1e-9 THEN 'above_one' END
        WHEN feature IN ('bureau_days_credit_most_recent', 'bureau_balance_most_recent_month',
                'prev_days_decision_most_recent', 'pos_months_most_recent') AND value > 0
            THEN 'after_application'
    END AS rule
FROM feature_values
WHERE rule IS NOT NULL
