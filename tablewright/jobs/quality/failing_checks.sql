WITH attempts AS (
    SELECT *, max(checked_at) FILTER (passed) OVER (PARTITION BY app_name, name) AS last_passed_at
    FROM check_log
)
SELECT
    app_name,
    name,
    last_passed_at,
    min(checked_at) AS failing_since,
    count(DISTINCT run_id) AS n_runs
FROM attempts
WHERE passed IS NOT TRUE AND (last_passed_at IS NULL OR checked_at >= last_passed_at)
GROUP BY app_name, name, last_passed_at
