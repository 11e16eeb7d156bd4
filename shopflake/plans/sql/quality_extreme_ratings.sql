-- Sold products at the highest or lowest rating among sold products.
WITH sold AS (
    SELECT f.product_id, p.name AS product_name, CAST(p.rating AS DOUBLE) AS rating
    FROM (SELECT DISTINCT product_id FROM sales_fact) f
    LEFT JOIN dim_product p ON p.product_id = f.product_id
), bounds AS (SELECT max(rating) AS hi, min(rating) AS lo FROM sold)
SELECT product_id, product_name, rating,
       CASE WHEN rating = hi THEN 'max_rating' ELSE 'min_rating' END AS rating_group
FROM sold, bounds
WHERE rating = hi OR rating = lo
