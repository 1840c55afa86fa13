WITH entries (table_name, key, content) AS (
    SELECT 'staff', staff_id, to_json(staff) FROM staff
    UNION ALL SELECT 'people_lines', line_id, to_json(people_lines) FROM people_lines
    UNION ALL SELECT 'employee_lines', line_id, to_json(employee_lines) FROM employee_lines
), keys AS (
    SELECT table_name, key, count(*) AS n, count(DISTINCT content) AS n_different
    FROM entries
    GROUP BY ALL
)
SELECT
    table_name,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS n_null_keys,
    count(key) FILTER (n > 1) AS n_repeated_keys,
    count(key) FILTER (n_different > 1) AS n_conflicting_keys,
    n_null_keys + n_conflicting_keys + if(table_name = 'staff', n_repeated_keys, 0) = 0 AS passed
FROM (VALUES ('staff'), ('people_lines'), ('employee_lines')) AS checked (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
