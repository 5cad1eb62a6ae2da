-- uses: earlier_applications
SELECT * EXCLUDE (amt_down_payment, name_contract_type, received_at),
    amt_credit - amt_application AS granted_surplus
FROM earlier_applications
