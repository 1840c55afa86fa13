WITH dated AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dob >= '0001'
            THEN year(try_cast(dob AS DATE))
        END AS born
    FROM persons
)
SELECT
    gender,
    (born // 10 * 10)::INTEGER AS decade,
    count(*) AS count,
    count(*) FILTER (salary > 3500) AS n_high_earners,
    avg(salary) AS avg_salary
FROM dated
GROUP BY ALL
