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
SELECT line_id, record IS NOT NULL AS is_record, name, age FROM parsed
