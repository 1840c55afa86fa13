SELECT
    'age' AS column_name,
    count(age) AS count,
    avg(age) AS mean,
    stddev_samp(age) AS stddev,
    min(age) AS min,
    max(age) AS max
FROM staff
UNION ALL
SELECT 'salary', count(salary), avg(salary), stddev_samp(salary), min(salary), max(salary)
FROM staff
