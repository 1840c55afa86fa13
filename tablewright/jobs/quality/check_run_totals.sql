WITH last_attempts AS (
    SELECT * FROM check_log QUALIFY checked_at = max(checked_at) OVER (PARTITION BY run_id, name)
), checks AS (
    SELECT run_id, bool_and(passed IS TRUE) AS ok FROM last_attempts GROUP BY run_id, name
)
SELECT
    run_id,
    count(*) AS total,
    count(*) FILTER (ok) AS passed,
    count(*) FILTER (NOT ok) AS failed,
    bool_and(ok) AS all_passed
FROM checks
GROUP BY run_id
