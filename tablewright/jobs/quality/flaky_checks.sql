WITH runs AS (
    SELECT name, bool_or(passed IS TRUE) AS ever_passed, bool_or(passed IS NOT TRUE) AS ever_failed
    FROM check_log
    GROUP BY run_id, name
)
SELECT
    name,
    count(*) AS n_runs,
    count(*) FILTER (ever_failed) AS n_failing_runs,
    count(*) FILTER (ever_failed AND ever_passed) AS n_flaky_runs,
    n_flaky_runs / nullif(n_failing_runs, 0) AS flaky_share
FROM runs
GROUP BY name
