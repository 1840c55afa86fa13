SELECT
    department,
    job,
    avg(salary) AS avg_salary,
    count(*) AS count,
    rank() OVER (PARTITION BY department ORDER BY avg(salary) DESC NULLS LAST)::INTEGER AS rank
FROM staff
GROUP BY department, job
