-- uses: refusal_flags
WITH segments AS (
    SELECT target, coalesce(name_contract_type, '(missing)') AS contract_type,
        coalesce(code_gender, '(missing)') AS gender,
        CASE was_refused WHEN 1 THEN 'refused' WHEN 0 THEN 'never_refused' ELSE 'no_history' END
            AS history
    FROM application LEFT JOIN refusal_flags USING (sk_id_curr)
    WHERE target IN (0, 1))
SELECT
    grouping(contract_type, gender, history)::INT AS level,
    coalesce(contract_type, '(all)') AS name_contract_type,
    coalesce(gender, '(all)') AS code_gender,
    coalesce(history, '(all)') AS refusal,
    count(*) AS application_count,
    sum(target)::BIGINT AS default_count,
    avg(target) AS default_rate
FROM segments
GROUP BY CUBE (contract_type, gender, history)
HAVING count(*) > 0
