-- uses: loan_level_join
SELECT * FROM loan_level_join WHERE sk_id_curr = 190334
