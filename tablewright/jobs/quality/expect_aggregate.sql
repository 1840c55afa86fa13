WITH figures (name, observed, expected, allowed) AS (
    SELECT 'mean_salary', avg(salary), 58750, 0 FROM staff
    UNION ALL SELECT 'mean_age', avg(age), 40, 5 FROM staff
    UNION ALL SELECT 'lowest_salary', min(salary), 0, 1 FROM staff
    UNION ALL SELECT 'highest_age', max(age), 70, 10 FROM staff
    UNION ALL SELECT 'mean_of_none', avg(salary), 0, 1 FROM staff WHERE staff_id IS NULL
)
SELECT name, (abs(observed - expected) <= allowed) IS TRUE AS passed, observed FROM figures
