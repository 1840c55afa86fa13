SELECT staff_id, salary, rank() OVER (ORDER BY salary DESC NULLS LAST) AS rank FROM staff
