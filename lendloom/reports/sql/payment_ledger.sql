-- uses: validated_installments
SELECT * FROM validated_installments ORDER BY sk_id_curr, days_instalment, sk_id_prev
