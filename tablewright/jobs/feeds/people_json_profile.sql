WITH objects AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM people_lines
), parsed AS (
    SELECT
        *,
        record ->> 'name' AS name,
        try_cast(regexp_extract(record ->> 'age', '^-?[0-9]+$') AS BIGINT) AS age
    FROM objects
)
SELECT 'count' AS summary, count(age)::DOUBLE AS age, count(name)::VARCHAR AS name FROM parsed
UNION ALL SELECT 'mean', avg(age), NULL FROM parsed
UNION ALL SELECT 'stddev', stddev_samp(age), NULL FROM parsed
UNION ALL SELECT 'min', min(age), min(name) FROM parsed
UNION ALL SELECT 'max', max(age), max(name) FROM parsed
