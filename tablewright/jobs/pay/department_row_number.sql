SELECT staff_id, department, salary, row_number() OVER by_salary::INTEGER AS row_no
FROM staff
WINDOW by_salary AS (PARTITION BY department ORDER BY salary DESC NULLS LAST, staff_id)
