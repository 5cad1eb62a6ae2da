-- uses: earlier_applications, credits
WITH decisions AS (
    SELECT sk_id_curr, sk_id_prev, max(days_decision) AS days_decision
    FROM earlier_applications
    WHERE sk_id_curr IS NOT NULL AND sk_id_prev IS NOT NULL AND days_decision IS NOT NULL
    GROUP BY sk_id_curr, sk_id_prev)
SELECT
    decisions.*,
    count(days_credit) AS prior_credit_count,
    count(*) FILTER (days_credit > days_decision - 365) AS prior_1y_credit_count,
    coalesce(sum(amt_credit_sum), 0) AS prior_credit_sum,
    days_decision - max(days_credit) AS days_since_last_credit
FROM decisions
LEFT JOIN credits ON credits.sk_id_curr = decisions.sk_id_curr AND days_credit <= days_decision
GROUP BY decisions.sk_id_curr, sk_id_prev, days_decision
