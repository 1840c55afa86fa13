SELECT
    staff_id,
    name,
    department,
    salary,
    rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST)::INTEGER AS rank
FROM staff
