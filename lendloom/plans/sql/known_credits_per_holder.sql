-- uses: known_credits
-- Each holder of a joint loan gets a loan id of their own.
SELECT * REPLACE (
    if(sk_id_bureau IS NULL, NULL, sk_id_curr || '/' || sk_id_bureau) AS sk_id_bureau)
FROM known_credits
