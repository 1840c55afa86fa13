WITH cells AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM persons) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (firstname, middlename, lastname, dob, gender, salary)
    )
), names AS (
    SELECT column_name FROM (DESCRIBE persons)
)
SELECT
    names.column_name,
    count(cells.column_name) - count(value) AS n_null,
    count(*) FILTER (value = '') AS n_empty,
    count(*) FILTER (regexp_full_match(value, '[ \t\n\r\x{A0}]+')) AS n_blank,
    count(*) FILTER (regexp_matches(value, '[^ \t\n\r\x{A0}]')) AS n_filled
FROM names LEFT JOIN cells ON names.column_name = cells.column_name
GROUP BY names.column_name
