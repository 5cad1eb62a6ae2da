-- uses: bureau_features
SELECT sk_id_curr, bureau_overdue_loan_ratio AS overdue_rate FROM bureau_features
