SELECT
    app_name,
    name,
    count(*) AS attempts,
    count(*) FILTER (passed IS NOT TRUE) AS failures,
    count(*) FILTER (passed IS NOT TRUE AND error != '') AS errors,
    failures / attempts AS failure_rate,
    rank() OVER (PARTITION BY app_name ORDER BY failures DESC)::INTEGER AS rank
FROM (SELECT DISTINCT * FROM check_log)
GROUP BY app_name, name
