SELECT
    gender,
    avg(salary) AS avg_salary,
    count(*) AS count,
    row_number() OVER (ORDER BY avg(salary) DESC NULLS LAST, gender NULLS FIRST)::INT AS position
FROM persons
GROUP BY gender
ORDER BY position
