SELECT row_number() OVER (ORDER BY price DESC NULLS LAST, product NULLS FIRST) AS position, *
FROM products
ORDER BY position
