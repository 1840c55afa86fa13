SELECT
    * EXCLUDE staff_id,
    count(*) AS entries,
    min(staff_id) AS first_staff_id,
    max(staff_id) AS last_staff_id
FROM staff
WHERE name != ''
GROUP BY ALL
HAVING entries > 1
