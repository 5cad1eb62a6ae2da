-- uses: validated_installments
SELECT *, if(amt_payment + 1e-9 < amt_instalment, 1, 0) AS is_underpaid
FROM validated_installments
