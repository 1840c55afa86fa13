WITH tidy AS (
    SELECT
        staff_id,
        nullif(trim(name, ' ' || chr(9) || chr(160)), '') AS name,
        CASE WHEN age BETWEEN 16 AND 100 THEN age END AS age,
        nullif(trim(job, ' ' || chr(9) || chr(160)), '') AS job,
        nullif(trim(department, ' ' || chr(9) || chr(160)), '') AS department,
        CASE WHEN salary >= 0 THEN salary END AS salary
    FROM staff
), counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY job) AS n_job,
        count(*) OVER (PARTITION BY department) AS n_department
    FROM tidy
), clean AS (
    SELECT
        staff_id,
        name,
        age,
        first_value(job) OVER (PARTITION BY lower(job) ORDER BY n_job DESC, job) AS job,
        first_value(department) OVER (
            PARTITION BY lower(department) ORDER BY n_department DESC, department
        ) AS department,
        salary
    FROM counted
)
SELECT min(staff_id) AS staff_id, name, age, job, department, salary, count(*) AS n_entries
FROM clean
GROUP BY name, age, job, department, salary, CASE WHEN name IS NULL THEN clean.staff_id END
