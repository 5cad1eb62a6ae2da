-- uses: applications
SELECT code_gender, count(amt_income_total) AS income_count, avg(amt_income_total) AS mean_income,
    mean_income - 1.96 * stddev_samp(amt_income_total) / sqrt(income_count) AS ci_low,
    mean_income + 1.96 * stddev_samp(amt_income_total) / sqrt(income_count) AS ci_high
FROM applications
WHERE code_gender != 'XNA'
GROUP BY code_gender
