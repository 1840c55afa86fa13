WITH figures (position, name, observed, low, high) AS (
    SELECT 1, 'has_rows', count(*), 1, 'infinity'::DOUBLE FROM products
    UNION ALL
    SELECT 2, 'no_null_price', count(*), 0, 0 FROM products WHERE price IS NULL
    UNION ALL
    SELECT 3, 'no_negative_price', count(*), 0, 0 FROM products WHERE price < 0
    UNION ALL
    SELECT 4, 'contains_prices', count(DISTINCT price), 3, 3
    FROM products
    WHERE price IN (100, 150, 200)
    UNION ALL
    SELECT 5, 'mean_price', avg(price), 100, 200 FROM products
)
SELECT position, name, (observed BETWEEN low AND high) IS TRUE AS passed, observed FROM figures
