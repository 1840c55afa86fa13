SELECT department, count(salary) AS n_salaries, median(salary::DOUBLE) AS median_salary
FROM staff
GROUP BY department
