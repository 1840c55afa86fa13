WITH checks (name, wanted, found) AS (
    SELECT 'high_earner_genders', ['F', 'M'], list(DISTINCT gender) FROM persons WHERE salary > 3500
    UNION ALL
    SELECT 'all_codes', ['F', 'M', 'X', 'Q'], list(DISTINCT gender) FROM persons
    UNION ALL
    SELECT 'round_salaries', ['3000', '4000', '5000'], list(DISTINCT salary::VARCHAR)
    FROM persons
    WHERE gender = 'F'
    UNION ALL
    SELECT 'far_negative', ['F', 'M'], list(DISTINCT gender) FROM persons WHERE salary < -1000
), gaps AS (
    SELECT name, [value FOR value IN wanted IF list_contains(found, value) IS NOT TRUE] AS absent
    FROM checks
)
SELECT name, len(absent) = 0 AS passed, coalesce(array_to_string(absent, ','), '') AS missing
FROM gaps
