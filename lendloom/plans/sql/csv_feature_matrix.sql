-- uses: csv_applications as applications, typed_table_load as credits
-- uses: csv_credit_months as credit_months, csv_earlier_applications as earlier_applications
-- uses: stream_csv_ingest as contract_months, csv_payments as payments, client_feature_matrix
SELECT * FROM client_feature_matrix
