-- uses: credit_months as all_credit_months
SELECT * REPLACE (
    cutoff || '/' || sk_id_bureau AS sk_id_bureau, months_balance - cutoff AS months_balance)
FROM (SELECT *, unnest([0, -6, -12, -24]) AS cutoff FROM all_credit_months)
WHERE months_balance <= cutoff
