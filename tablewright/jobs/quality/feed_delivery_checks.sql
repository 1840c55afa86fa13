WITH senders AS (
    SELECT
        feed,
        count(*) FILTER (exported_at > received_at) AS n_early,
        count(*) FILTER (exported_at IS NULL) / count(*) AS undated,
        count(*) FILTER (received_at > exported_at + INTERVAL 24 HOURS) / count(*) AS late
    FROM (SELECT DISTINCT * FROM people_lines)
    GROUP BY feed
)
SELECT feed, 'exported_before_received' AS name, n_early = 0 AS passed, n_early AS observed
FROM senders
UNION ALL SELECT feed, 'few_undated_lines', undated <= 0.01, undated FROM senders
UNION ALL SELECT feed, 'few_late_lines', late <= 0.05, late FROM senders
