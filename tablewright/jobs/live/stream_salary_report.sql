SELECT
    gender,
    avg(salary) AS avg_salary,
    count(*) AS count,
    count(*) FILTER (salary > 3500) AS n_high_earners
FROM persons
GROUP BY gender
