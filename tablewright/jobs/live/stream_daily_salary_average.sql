WITH objects AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM (SELECT DISTINCT * FROM employee_lines)
), parsed AS (
    SELECT
        *,
        record ->> 'name' AS name,
        try_cast(regexp_extract(record ->> 'salary', '^-?[0-9]+$') AS BIGINT) AS salary
    FROM objects
)
SELECT
    exported_at::DATE AS export_day,
    count(*) AS count,
    avg(salary) AS avg_salary,
    count(*) FILTER (received_at > exported_at + INTERVAL 24 HOURS) AS n_late
FROM parsed
WHERE salary IS NOT NULL AND exported_at IS NOT NULL
GROUP BY export_day
