SELECT row_number() OVER by_age AS position, staff_id, name, age, salary
FROM staff
WINDOW by_age AS (ORDER BY age NULLS FIRST, staff_id)
ORDER BY position
