-- uses: screened_values
WITH dated AS (
    SELECT feature, value, decided_at < '2025-01-01' AS in_baseline,
        date_trunc('quarter', decided_at)::DATE AS quarter_start
    FROM screened_values JOIN application USING (sk_id_curr)
    WHERE decided_at IS NOT NULL),
ranked AS (
    SELECT *,
        count(value) FILTER (in_baseline) OVER (PARTITION BY feature) AS n,
        count(value) FILTER (in_baseline) OVER (PARTITION BY feature ORDER BY value)
            - count(value) FILTER (in_baseline) OVER (PARTITION BY feature, value) AS smaller
    FROM dated),
counts AS (
    SELECT feature, if(in_baseline, NULL, quarter_start) AS period, count(*) AS n,
        CASE WHEN value IS NULL THEN 0 WHEN ranked.n = 0 THEN 1
            ELSE least(1 + 10 * smaller // ranked.n, 10) END AS bin
    FROM ranked
    GROUP BY ALL),
shares AS (
    SELECT feature, period, slot, sum(n)::BIGINT AS application_count,
        (sum(if(bin = slot, n, 0))::DOUBLE + 0.5) / (application_count + 5.5) AS share
    FROM (SELECT *, unnest(range(11)) AS slot FROM counts)
    GROUP BY feature, period, slot)
SELECT feature, later.period AS quarter_start, later.application_count,
    sum((later.share - baseline.share) * ln(later.share / baseline.share)) AS psi
FROM shares AS later JOIN shares AS baseline USING (feature, slot)
WHERE later.period IS NOT NULL AND baseline.period IS NULL
GROUP BY ALL
