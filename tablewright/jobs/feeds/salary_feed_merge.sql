WITH objects AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM employee_lines
), parsed AS (
    SELECT
        *,
        record ->> 'name' AS name,
        try_cast(regexp_extract(record ->> 'salary', '^-?[0-9]+$') AS BIGINT) AS salary
    FROM objects
), newest AS (
    SELECT staff_id, name, salary
    FROM parsed
    WHERE salary IS NOT NULL AND staff_id IS NOT NULL AND exported_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY exported_at DESC, line_id DESC) = 1
)
SELECT
    coalesce(staff.staff_id, newest.staff_id) AS staff_id,
    if(staff.staff_id IS NULL, newest.name, staff.name) AS name,
    age,
    job,
    department,
    coalesce(newest.salary, staff.salary) AS salary,
    CASE
        WHEN staff.staff_id IS NULL THEN 'inserted'
        WHEN newest.staff_id IS NULL OR newest.salary = staff.salary THEN 'kept'
        ELSE 'updated'
    END AS action
FROM staff FULL JOIN newest ON staff.staff_id = newest.staff_id
