WITH objects AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM employee_lines
), parsed AS (
    SELECT
        *,
        record ->> 'name' AS name,
        try_cast(regexp_extract(record ->> 'salary', '^-?[0-9]+$') AS BIGINT) AS salary
    FROM objects
)
SELECT name, salary FROM parsed WHERE record IS NOT NULL
