-- uses: screened_values, feature_names
WITH ranked AS (
    SELECT feature, target, value,
        sum(1 - target) OVER so_far - sum(1 - target) OVER (PARTITION BY feature, value) / 2
            AS goods_outranked,
        sum(1 - target) OVER so_far / nullif(sum(1 - target) OVER (PARTITION BY feature), 0)
            - sum(target) OVER so_far / nullif(sum(target) OVER (PARTITION BY feature), 0) AS gap
    FROM screened_values
    WHERE target IN (0, 1) AND value IS NOT NULL
    WINDOW so_far AS (PARTITION BY feature ORDER BY value))
SELECT
    feature,
    count(*) FILTER (target = 0) AS good_count,
    count(*) FILTER (target = 1) AS default_count,
    avg(value) FILTER (target = 0) AS good_mean,
    avg(value) FILTER (target = 1) AS default_mean,
    sum(goods_outranked * target) / nullif(good_count * default_count, 0) AS auc,
    max(abs(gap)) AS ks
FROM feature_names LEFT JOIN ranked USING (feature)
GROUP BY feature
