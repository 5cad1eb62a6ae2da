-- uses: validated_installments
SELECT *, amt_payment / (nullif(amt_instalment, 0) + 1e-9) AS payment_ratio
FROM validated_installments
