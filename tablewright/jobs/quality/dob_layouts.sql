WITH dates AS (
    SELECT
        dob,
        regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND dob >= '0001'
            AND try_cast(dob AS DATE) IS NOT NULL AS is_readable
    FROM persons
)
SELECT
    regexp_replace(regexp_replace(dob, '[0-9]', '9', 'g'), '\pL+', 'a', 'g') AS layout,
    count(*) AS n_rows,
    count(*) FILTER (is_readable) AS n_readable,
    min(dob) FILTER (NOT is_readable) AS example
FROM dates
GROUP BY layout
