WITH dated AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dob >= '0001'
            THEN year(try_cast(dob AS DATE))
        END AS born
    FROM persons
), used AS (
    SELECT
        *,
        born - avg(born) OVER (PARTITION BY gender) AS x,
        salary - avg(salary) OVER (PARTITION BY gender) AS y
    FROM dated
    WHERE salary > 0 AND born BETWEEN 1920 AND 2019
), fit AS (
    SELECT coalesce(sum(x * y) / nullif(sum(x * x), 0), 0) AS slope, avg(born) AS mean_year
    FROM used
)
SELECT
    gender,
    count(*) AS count,
    avg(salary) AS avg_salary,
    avg(salary) + (SELECT slope FROM fit) * ((SELECT mean_year FROM fit) - avg(born))
        AS adjusted_salary
FROM used
GROUP BY gender
