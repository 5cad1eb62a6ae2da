-- uses: screened_values
WITH binned AS (
    SELECT *, if(value IS NULL, 0,
        1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1)
            // count(value) OVER (PARTITION BY feature))::INT AS bin
    FROM screened_values
    WHERE target IN (0, 1)),
bins AS (
    SELECT feature, bin, min(value) AS min_value, max(value) AS max_value,
        count(*) FILTER (target = 0) AS good_count, count(*) FILTER (target = 1) AS default_count,
        avg(target) AS default_rate
    FROM binned
    GROUP BY feature, bin),
shares AS (
    SELECT *,
        (good_count + 0.5) / sum(good_count + 0.5) OVER (PARTITION BY feature) AS goods,
        (default_count + 0.5) / sum(default_count + 0.5) OVER (PARTITION BY feature) AS defaults
    FROM bins)
SELECT * EXCLUDE (goods, defaults), ln(goods / defaults) AS woe,
    sum((goods - defaults) * ln(goods / defaults)) OVER (PARTITION BY feature) AS information_value
FROM shares
