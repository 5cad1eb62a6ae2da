-- uses: credits_with_own_recency as loan_level_join, bureau_rollup
SELECT * FROM bureau_rollup
