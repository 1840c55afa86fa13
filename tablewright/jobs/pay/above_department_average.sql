SELECT staff_id, name, department, salary, avg(salary) OVER colleagues AS department_avg
FROM staff
WINDOW colleagues AS (PARTITION BY department)
QUALIFY salary::HUGEINT * count(salary) OVER colleagues > sum(salary) OVER colleagues
