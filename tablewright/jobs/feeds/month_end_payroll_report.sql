WITH objects AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM employee_lines
), parsed AS (
    SELECT
        *,
        try_cast(regexp_extract(record ->> 'salary', '^-?[0-9]+$') AS BIGINT) AS salary,
        date_trunc('month', exported_at)::DATE AS month
    FROM objects
), usable AS (
    SELECT * FROM parsed
    WHERE salary IS NOT NULL AND exported_at IS NOT NULL AND staff_id IN (SELECT staff_id FROM staff)
), month_ends AS (
    SELECT
        staff.department,
        months.month,
        usable.line_id,
        coalesce(usable.salary, staff.salary) AS salary
    FROM staff
    CROSS JOIN (SELECT DISTINCT month FROM usable) AS months
    LEFT JOIN usable ON usable.staff_id = staff.staff_id AND usable.month <= months.month
    QUALIFY row_number() OVER (
        PARTITION BY staff.staff_id, months.month ORDER BY exported_at DESC, line_id DESC
    ) = 1
)
SELECT
    department,
    month,
    count(*) AS count,
    count(line_id) AS n_from_payroll,
    sum(salary)::DECIMAL(38, 0) AS total_salary,
    sum(salary)::DOUBLE / count(salary) AS avg_salary
FROM month_ends
GROUP BY department, month
