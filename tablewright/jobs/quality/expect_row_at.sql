WITH ordered AS (
    SELECT staff_id, age, row_number() OVER (ORDER BY age NULLS FIRST, staff_id) - 1 AS place
    FROM staff
), checks (name, place, expected) AS (
    SELECT 'first', 0, NULL
    UNION ALL SELECT 'fifth', 4, 25
    UNION ALL SELECT 'middle', count(*) // 2, 38 FROM staff
    UNION ALL SELECT 'last', count(*) - 1, 35 FROM staff
    UNION ALL SELECT 'beyond', count(*), NULL FROM staff
)
SELECT
    name,
    staff_id IS NOT NULL AND age IS NOT DISTINCT FROM expected AS passed,
    staff_id,
    age AS observed
FROM checks LEFT JOIN ordered USING (place)
