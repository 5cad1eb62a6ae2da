-- uses: earlier_applications
SELECT
    sk_id_curr,
    avg(amt_application) AS amt_application_mean,
    avg(amt_credit) AS amt_credit_mean,
    avg(amt_annuity) AS amt_annuity_mean,
    avg(cnt_payment) AS cnt_payment_mean
FROM earlier_applications
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
