-- uses: credits as all_credits
-- The cutoff becomes part of both ids, which keeps the snapshots apart.
SELECT * REPLACE (
    {'cutoff': cutoff, 'id': sk_id_curr} AS sk_id_curr,
    cutoff || '/' || sk_id_bureau AS sk_id_bureau,
    days_credit - 30 * cutoff AS days_credit)
FROM (SELECT *, unnest([0, -6, -12, -24]) AS cutoff FROM all_credits)
WHERE days_credit <= 30 * cutoff AND sk_id_curr IS NOT NULL
