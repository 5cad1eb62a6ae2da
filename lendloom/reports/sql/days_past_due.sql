-- uses: validated_installments
SELECT *, if(days_entry_payment < days_instalment, 0, days_entry_payment - days_instalment) AS dpd
FROM validated_installments
