WITH objects AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM employee_lines
), parsed AS (
    SELECT *, try_cast(regexp_extract(record ->> 'salary', '^-?[0-9]+$') AS BIGINT) AS new_salary
    FROM objects
), newest AS (
    SELECT staff_id, new_salary, line_id
    FROM parsed
    WHERE new_salary IS NOT NULL AND exported_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY exported_at DESC, line_id DESC) = 1
)
SELECT staff_id, salary, new_salary, line_id, new_salary / salary AS ratio
FROM staff JOIN newest USING (staff_id)
WHERE salary > 0 AND ratio NOT BETWEEN 0.5 AND 2
