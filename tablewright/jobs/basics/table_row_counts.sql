SELECT 'staff' AS table_name, count(*) AS n_rows FROM staff
UNION ALL SELECT 'persons', count(*) FROM persons
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'numbers', count(*) FROM numbers
UNION ALL SELECT 'languages', count(*) FROM languages
UNION ALL SELECT 'people_lines', count(*) FROM people_lines
UNION ALL SELECT 'employee_lines', count(*) FROM employee_lines
UNION ALL SELECT 'check_log', count(*) FROM check_log
