SELECT *, count(*) AS copies FROM persons GROUP BY ALL HAVING copies > 1
