-- Revenue per (product category, pet category) reached through the product.
SELECT c.product_category, c.pet_category,
       CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_revenue
FROM sales_fact f
LEFT JOIN dim_product p ON p.product_id = f.product_id
LEFT JOIN dim_category c ON c.category_id = p.category_id
GROUP BY c.product_category, c.pet_category
