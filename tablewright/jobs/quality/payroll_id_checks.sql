SELECT
    feed,
    count(*) FILTER (staff_id IN (SELECT staff_id FROM staff)) AS n_known,
    count(staff_id) - n_known AS n_unknown,
    count(*) - count(staff_id) AS n_missing
FROM (SELECT DISTINCT * FROM employee_lines)
GROUP BY feed
