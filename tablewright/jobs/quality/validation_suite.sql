WITH objects AS (
    SELECT CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record FROM people_lines
), ranked AS (
    SELECT department, rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) AS rank
    FROM staff
), counts (position, name, observed) AS (
    SELECT 1, 'Range Operations', count(*) FROM numbers
    UNION ALL
    SELECT 2, 'DataFrame Creation', count(*) FROM persons
    UNION ALL
    SELECT 3, 'DataFrame Operations', count(*) FROM staff WHERE age > 28
    UNION ALL
    SELECT 4, 'SQL Queries', count(*) FROM products WHERE price > 100
    UNION ALL
    SELECT 5, 'JSON Handling', count((record ->> 'name') || (record ->> 'age')) FROM objects
    UNION ALL
    SELECT 6, 'UDF Functionality', count(*) FROM numbers WHERE number::HUGEINT * number > 2147483647
    UNION ALL
    SELECT 7, 'Window Functions', count(*) FROM (SELECT DISTINCT * FROM ranked WHERE rank = 2)
)
SELECT
    position,
    name,
    if(name = 'UDF Functionality', observed = 0, observed > 0) AS passed,
    observed,
    NULL::VARCHAR AS error
FROM counts
