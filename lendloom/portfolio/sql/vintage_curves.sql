-- uses: earlier_applications, payments
WITH contracts AS (
    SELECT sk_id_curr, sk_id_prev, floor(-max(days_decision) / 365)::BIGINT AS vintage
    FROM earlier_applications
    WHERE name_contract_status = 'Approved' AND days_decision <= 0
        AND sk_id_curr IS NOT NULL AND sk_id_prev IS NOT NULL
    GROUP BY sk_id_curr, sk_id_prev),
due AS (
    SELECT vintage, (sk_id_curr, sk_id_prev) AS contract, num_instalment_number AS k,
        days_entry_payment - days_instalment > 30 AS severe
    FROM contracts JOIN payments USING (sk_id_curr, sk_id_prev)
    WHERE num_instalment_number IS NOT NULL),
steps AS (
    SELECT
        vintage,
        k AS num_instalment_number,
        (SELECT count(*) FROM contracts c WHERE c.vintage = due.vintage) AS cohort_size,
        count(DISTINCT contract) AS observed_contracts,
        (SELECT count(DISTINCT contract) FROM due AS d
            WHERE d.vintage = due.vintage AND d.k <= due.k AND d.severe) AS severe_contracts
    FROM due
    GROUP BY vintage, k)
SELECT *, severe_contracts / cohort_size AS severe_rate FROM steps
