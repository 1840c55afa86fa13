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
SELECT staff_id, name, salary, exported_at, line_id
FROM parsed
WHERE salary IS NOT NULL AND staff_id IS NOT NULL AND exported_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY exported_at DESC, line_id DESC) = 1
