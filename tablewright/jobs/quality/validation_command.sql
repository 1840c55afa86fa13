WITH outcomes (suite, ok) AS (
    SELECT 'structure', unnest([
        count(*) > 0,
        (SELECT list_has_all(list(column_name), ['name', 'age', 'salary']) FROM (DESCRIBE staff)),
        count(staff_id) = count(*)
    ])
    FROM staff
    UNION ALL
    SELECT 'content', unnest([
        count(salary) = count(*),
        count(*) FILTER (salary < 0) = 0,
        count(department) = count(*),
        count(*) FILTER (age > 28) > 0
    ])
    FROM staff
)
SELECT
    suite,
    count(*) AS total,
    count(*) FILTER (ok) AS passed,
    count(*) FILTER (NOT ok) AS failed,
    bool_and(ok) AS all_passed,
    if(bool_and(ok), 0, 1) AS exit_code
FROM outcomes
GROUP BY suite
