SELECT source, count(amount) AS n_amounts, avg(amount) AS avg_amount, max(amount) AS max_amount
FROM (
    SELECT 'persons' AS source, salary AS amount FROM persons
    UNION ALL SELECT 'staff', salary FROM staff
    UNION ALL SELECT 'products', price FROM products
)
GROUP BY source
