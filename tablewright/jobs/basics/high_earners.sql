SELECT * FROM persons WHERE salary > 3500
