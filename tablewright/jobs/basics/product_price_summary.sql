SELECT count(*) FILTER (price > 100) AS n_over_100, avg(price) AS avg_price FROM products
