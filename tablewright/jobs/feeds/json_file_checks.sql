WITH objects AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM (SELECT DISTINCT * FROM people_lines)
)
SELECT
    file_name,
    count(record) AS n_records,
    count(*) FILTER (record IS NULL AND NOT regexp_full_match(line, '[ \t]*')) AS n_damaged,
    count(*) FILTER (json_exists(record, 'name')) > 0 AS has_name,
    count(*) FILTER (json_exists(record, 'age')) > 0 AS has_age,
    n_records > 0 AND n_damaged = 0 AND has_name AND has_age AS all_passed
FROM objects
GROUP BY file_name
