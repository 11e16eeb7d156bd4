-- Products sold strictly after their expiry date.
SELECT f.product_id, p.name AS product_name, p.expiry_date, count(*) AS lines,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue
FROM sales_fact f JOIN dim_product p ON p.product_id = f.product_id
WHERE f.sale_date IS NOT NULL AND p.expiry_date IS NOT NULL AND f.sale_date > p.expiry_date
GROUP BY f.product_id, p.name, p.expiry_date
