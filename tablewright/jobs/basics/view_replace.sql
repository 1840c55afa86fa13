SELECT
    'before' AS moment,
    'firstname,middlename,lastname,dob,gender,salary' AS column_names,
    count(*) AS n_rows,
    avg(salary) AS avg_salary
FROM persons
UNION ALL
SELECT 'after', 'staff_id,name,age,job,department,salary', count(*), avg(salary) FROM staff
