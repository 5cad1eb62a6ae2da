-- uses: earlier_applications
SELECT * EXCLUDE (amt_down_payment, name_contract_type, received_at),
    coalesce(amt_credit / nullif(amt_application, 0), 0) AS granted_share
FROM earlier_applications
