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
    feed,
    avg(salary) AS avg_salary,
    count(*) AS count,
    row_number() OVER (ORDER BY avg(salary) DESC NULLS LAST, feed NULLS FIRST)::INTEGER AS position
FROM parsed
WHERE record IS NOT NULL
GROUP BY feed
ORDER BY position
