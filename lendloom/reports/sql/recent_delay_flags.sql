-- uses: credits_with_own_recency
SELECT sk_id_curr, sk_id_bureau, bureau_balance_most_recent_month, bureau_balance_dpd_max,
    if(bureau_balance_most_recent_month >= -3 AND bureau_balance_dpd_max > 0, 1, 0)
        AS is_recent_and_late
FROM credits_with_own_recency
WHERE sk_id_curr IS NOT NULL
