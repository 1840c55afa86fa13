WITH spellings AS (
    SELECT
        department,
        count(*) AS n_rows,
        lower(trim(department, ' ' || chr(9) || chr(160))) AS label
    FROM staff
    GROUP BY department
)
SELECT department, n_rows, first_value(department) OVER by_use AS usual_spelling
FROM spellings
WINDOW by_use AS (PARTITION BY label ORDER BY n_rows DESC, department)
QUALIFY department != usual_spelling
