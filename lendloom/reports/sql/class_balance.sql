SELECT target, count(*) AS application_count,
    count(*) / (SELECT count(target) FROM application) AS share
FROM application
WHERE target IS NOT NULL
GROUP BY target
