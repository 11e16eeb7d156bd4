-- Ten sold products with the most reviews; ties broken by id.
SELECT f.product_id, p.name AS product_name, CAST(p.reviews AS INTEGER) AS reviews_count
FROM (SELECT DISTINCT product_id FROM sales_fact) f
LEFT JOIN dim_product p ON p.product_id = f.product_id
ORDER BY reviews_count DESC NULLS LAST, f.product_id ASC NULLS LAST
LIMIT 10
