WITH objects AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM (SELECT DISTINCT * FROM employee_lines)
), parsed AS (
    SELECT
        *,
        record ->> 'name' AS name,
        try_cast(regexp_extract(record ->> 'salary', '^-?[0-9]+$') AS BIGINT) AS salary
    FROM objects
), files AS (
    SELECT file_name, avg(salary) AS observed, min(received_at) < '2025-03-01' AS is_earlier
    FROM parsed
    WHERE salary IS NOT NULL
    GROUP BY file_name
), centred AS (
    SELECT *, (SELECT median(observed) FROM files WHERE is_earlier) AS expected FROM files
), limited AS (
    SELECT *, (SELECT 5 * median(abs(observed - expected)) FROM centred WHERE is_earlier) AS allowed
    FROM centred
)
SELECT
    file_name,
    observed,
    expected,
    allowed,
    (abs(observed - expected) <= allowed) IS TRUE AS passed
FROM limited
WHERE NOT is_earlier
