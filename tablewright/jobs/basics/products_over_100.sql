SELECT * FROM products WHERE price > 100
