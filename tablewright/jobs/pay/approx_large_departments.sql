SELECT department, count(*) AS approx_count
FROM staff
GROUP BY department
HAVING count(*) * 100 >= (SELECT count(*) FROM staff)
