-- uses: applications
SELECT
    (decided_at::DATE - days_before)::TIMESTAMP AS window_start,
    coalesce(name_contract_type, '(missing)') AS name_contract_type,
    count(*) AS application_count,
    count(*) FILTER (target IN (0, 1)) AS labelled_count,
    count(*) FILTER (target = 1) AS default_count,
    avg(target) FILTER (target IN (0, 1)) AS default_rate,
    avg(amt_income_total) AS mean_income
FROM (SELECT *, unnest(range(7))::INT AS days_before FROM applications)
WHERE decided_at IS NOT NULL
GROUP BY 1, 2
