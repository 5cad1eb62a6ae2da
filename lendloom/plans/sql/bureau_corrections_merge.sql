-- uses: credits as all_credits, winning_corrections
SELECT * EXCLUDE (received_at), NULL::BIGINT AS correction_id
FROM all_credits ANTI JOIN winning_corrections USING (sk_id_bureau)
UNION ALL BY NAME
SELECT * EXCLUDE (change_type, issued_at, received_at)
FROM winning_corrections
WHERE change_type = 'upsert'
