WITH objects AS (
    SELECT CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM employee_lines
    WHERE NOT regexp_full_match(line, '[ \t]*')
), figures AS (
    SELECT
        count(record) AS n_objects,
        count(*) - count(record) AS n_bad,
        avg(try_cast(regexp_extract(record ->> 'salary', '^-?[0-9]+$') AS BIGINT)) AS mean
    FROM objects
), loads (batch, mode) AS (
    VALUES ('all', 'PERMISSIVE'), ('all', 'DROPMALFORMED'), ('all', 'FAILFAST'), ('sound', 'FAILFAST')
)
SELECT
    batch,
    mode,
    NOT (batch = 'all' AND mode = 'FAILFAST' AND n_bad > 0) AS loaded,
    CASE WHEN loaded THEN n_objects + if(mode = 'PERMISSIVE', n_bad, 0) END AS n_rows,
    CASE WHEN loaded THEN if(batch = 'all', n_bad, 0) END AS n_damaged,
    CASE WHEN loaded THEN mean END AS avg_salary
FROM loads, figures
