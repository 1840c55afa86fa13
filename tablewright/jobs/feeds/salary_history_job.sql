WITH objects AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM employee_lines
), parsed AS (
    SELECT *, try_cast(regexp_extract(record ->> 'salary', '^-?[0-9]+$') AS BIGINT) AS salary
    FROM objects
), corrected AS (
    SELECT staff_id, exported_at AS valid_from, arg_max(salary, line_id) AS salary
    FROM parsed
    WHERE salary IS NOT NULL AND staff_id IS NOT NULL AND exported_at IS NOT NULL
    GROUP BY staff_id, exported_at
), openings AS (
    SELECT *, lag(salary) OVER (PARTITION BY staff_id ORDER BY valid_from) AS previous_salary
    FROM corrected
    QUALIFY salary IS DISTINCT FROM previous_salary
)
SELECT
    staff_id,
    row_number() OVER in_time AS period_no,
    salary,
    valid_from,
    lead(valid_from) OVER in_time AS valid_to,
    previous_salary
FROM openings
WINDOW in_time AS (PARTITION BY staff_id ORDER BY valid_from)
