WITH objects AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM (SELECT DISTINCT * FROM employee_lines)
), parsed AS (
    SELECT
        *,
        record ->> 'name' AS name,
        try_cast(regexp_extract(record ->> 'salary', '^-?[0-9]+$') AS BIGINT) AS salary
    FROM objects
), classified AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
            WHEN record IS NULL THEN 'damaged'
            WHEN name IS NULL THEN 'no_name'
            WHEN salary IS NULL AND (record ->> 'salary') IS NOT NULL THEN 'bad_salary'
            ELSE 'accepted'
        END AS status
    FROM parsed
)
SELECT
    line_id,
    status,
    CASE WHEN status = 'accepted' THEN name END AS name,
    CASE WHEN status = 'accepted' THEN salary END AS salary,
    CASE WHEN status != 'accepted' THEN line END AS raw_line
FROM classified
