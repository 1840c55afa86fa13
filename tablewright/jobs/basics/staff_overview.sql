SELECT
    count(*) FILTER (age > 28) AS n_over_28,
    count(*) AS n_names,
    avg(salary) AS avg_salary,
    first(staff_id ORDER BY age NULLS FIRST, staff_id) AS first_staff_id,
    first(name ORDER BY age NULLS FIRST, staff_id) AS first_staff_name,
    last(staff_id ORDER BY age NULLS FIRST, staff_id) AS last_staff_id,
    last(name ORDER BY age NULLS FIRST, staff_id) AS last_staff_name
FROM staff
