-- uses: csv_payments as payments, installments_features
SELECT * FROM installments_features
