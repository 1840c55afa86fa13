SELECT department, row_number() OVER by_salary::INTEGER AS position, staff_id, name, salary
FROM staff
WHERE salary IS NOT NULL
WINDOW by_salary AS (PARTITION BY department ORDER BY salary DESC, staff_id)
QUALIFY position <= 3
