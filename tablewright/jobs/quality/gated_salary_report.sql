WITH batches AS (
    SELECT 'raw' AS batch, * FROM persons
    UNION ALL
    SELECT 'paid', * FROM persons WHERE salary > 0
), gates AS (
    SELECT
        names.batch,
        (count(batches.batch) = 0)::INTEGER
            + (count(salary) < count(batches.batch))::INTEGER
            + (count(*) FILTER (salary < 0) > 0)::INTEGER AS failed_checks
    FROM (VALUES ('raw'), ('paid')) AS names (batch)
    LEFT JOIN batches ON names.batch = batches.batch
    GROUP BY names.batch
)
SELECT
    batch, gender, 'passed' AS status, failed_checks, avg(salary) AS avg_salary, count(*) AS count
FROM gates JOIN batches USING (batch)
WHERE failed_checks = 0
GROUP BY ALL
UNION ALL
SELECT batch, NULL, 'blocked', failed_checks, NULL, NULL FROM gates WHERE failed_checks > 0
