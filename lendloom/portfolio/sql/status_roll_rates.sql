-- uses: monthly_states
SELECT a.state AS from_state, b.state AS to_state, count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS roll_rate
FROM monthly_states AS a
JOIN monthly_states AS b
    ON a.sk_id_bureau = b.sk_id_bureau AND a.months_balance + 1 = b.months_balance
GROUP BY a.state, b.state
