-- uses: known_credits_per_holder as credits, known_credit_months_per_holder as credit_months
-- uses: known_earlier_applications as earlier_applications
-- uses: known_contract_months as contract_months, known_payments as payments
-- uses: client_feature_matrix
SELECT * FROM client_feature_matrix
