-- uses: credits
WITH by_status AS (
    SELECT
        sk_id_curr,
        status,
        min(days_credit) FILTER (credit_active = status) AS days_credit_min,
        max(days_credit) FILTER (credit_active = status) AS days_credit_max,
        avg(days_credit) FILTER (credit_active = status) AS days_credit_mean,
        coalesce(sum(amt_credit_sum) FILTER (credit_active = status), 0) AS amt_credit_sum_sum,
        avg(amt_credit_sum) FILTER (credit_active = status) AS amt_credit_sum_mean,
        max(amt_credit_sum) FILTER (credit_active = status) AS amt_credit_sum_max,
        coalesce(sum(amt_credit_sum_debt) FILTER (credit_active = status), 0)
            AS amt_credit_sum_debt_sum,
        avg(amt_credit_sum_debt) FILTER (credit_active = status) AS amt_credit_sum_debt_mean,
        count(amt_credit_max_overdue) FILTER (credit_active = status)
            AS amt_credit_max_overdue_count,
        max(amt_credit_max_overdue) FILTER (credit_active = status) AS amt_credit_max_overdue_max
    FROM (SELECT *, unnest(['Active', 'Closed']) AS status FROM credits)
    GROUP BY sk_id_curr, status)
SELECT *
FROM (
    SELECT sk_id_curr, COLUMNS('^(days|amt)_.*') AS "active_\0"
    FROM by_status WHERE status = 'Active')
JOIN (
    SELECT sk_id_curr, COLUMNS('^(days|amt)_.*') AS "closed_\0"
    FROM by_status WHERE status = 'Closed') USING (sk_id_curr)
