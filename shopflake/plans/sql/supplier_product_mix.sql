-- Distinct products sold and revenue per supplier and product category pair.
SELECT f.supplier_id, c.product_category, c.pet_category,
       count(DISTINCT f.product_id) AS products,
       CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_revenue
FROM sales_fact f
LEFT JOIN dim_product p ON p.product_id = f.product_id
LEFT JOIN dim_category c ON c.category_id = p.category_id
GROUP BY f.supplier_id, c.product_category, c.pet_category
