-- Buying customers and revenue per customer pet type.
SELECT t.pet_type_name, count(DISTINCT f.customer_id) AS customers,
       CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_revenue
FROM sales_fact f
LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
LEFT JOIN dim_pet_type t ON t.pet_type_id = c.pet_type_id
GROUP BY t.pet_type_name
