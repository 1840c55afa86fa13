SELECT
    checked_at::DATE - days_back::INTEGER AS first_day,
    name,
    count(*) AS n_rows,
    count(*) FILTER (passed IS NOT TRUE) AS n_failed,
    n_failed / n_rows AS failure_rate
FROM check_log, range(7) AS period (days_back)
GROUP BY first_day, name
