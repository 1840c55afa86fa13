WITH sizes AS (
    SELECT
        'languages' AS table_name,
        count(*) AS n,
        2 * count(*) - count(language_name) - count(release_year) AS n_null
    FROM languages
    UNION ALL
    SELECT
        'staff',
        count(*),
        5 * count(*) - count(name) - count(age) - count(job) - count(department) - count(salary)
    FROM staff
)
SELECT
    table_name,
    n <= 1000 AS delivered,
    CASE WHEN n <= 1000 THEN n END AS n_rows,
    CASE WHEN n <= 1000 THEN n_null END AS n_null_cells
FROM sizes
