-- uses: applications
SELECT name_contract_type, count(amt_income_total) AS value_count, avg(amt_income_total) AS mean,
    mean - 1.96 * stddev_samp(amt_income_total) / sqrt(value_count) AS ci_low,
    mean + 1.96 * stddev_samp(amt_income_total) / sqrt(value_count) AS ci_high
FROM applications
WHERE name_contract_type != 'XNA'
GROUP BY name_contract_type
