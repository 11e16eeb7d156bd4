-- Every sold product with its rating and reviews.
SELECT f.product_id, p.name AS product_name, CAST(p.rating AS DOUBLE) AS avg_rating,
       CAST(p.reviews AS INTEGER) AS reviews_count
FROM (SELECT DISTINCT product_id FROM sales_fact) f
LEFT JOIN dim_product p ON p.product_id = f.product_id
