WITH cells AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM persons) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (firstname, middlename, lastname, dob, gender, salary)
    )
), names AS (
    SELECT column_name FROM (DESCRIBE persons)
), numerals AS (
    SELECT *, try_cast(regexp_extract(value, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS number
    FROM names LEFT JOIN cells USING (column_name)
)
SELECT
    column_name,
    count(value) AS count,
    avg(number) AS mean,
    stddev_samp(number) AS stddev,
    if(column_name = 'salary', min(try_cast(value AS BIGINT))::VARCHAR, min(value)) AS min,
    if(column_name = 'salary', max(try_cast(value AS BIGINT))::VARCHAR, max(value)) AS max
FROM numerals
GROUP BY column_name
