WITH counts (name, observed, expected) AS (
    SELECT 'one_row_per_id', count(*), count(DISTINCT staff_id) FROM staff
    UNION ALL SELECT 'two_over_28', count(*), 2 FROM staff WHERE age > 28
    UNION ALL SELECT 'no_negative_salary', count(*), 0 FROM staff WHERE salary < 0
    UNION ALL SELECT 'no_null_name', count(*), 0 FROM staff WHERE name IS NULL
    UNION ALL SELECT 'no_age_over_1000', count(*), 0 FROM staff WHERE age > 1000
)
SELECT name, observed = expected AS passed, observed, expected FROM counts
