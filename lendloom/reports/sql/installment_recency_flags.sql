-- uses: validated_installments
SELECT *,
    if(days_instalment > -365, 1, 0) AS is_recent_1y,
    if(days_instalment >= -90, 1, 0) AS is_recent_90d
FROM validated_installments
