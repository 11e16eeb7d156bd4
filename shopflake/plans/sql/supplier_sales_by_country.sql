-- Revenue per supplier country, reached through the supplier's city.
SELECT co.country_name, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_revenue
FROM sales_fact f
LEFT JOIN dim_supplier s ON s.supplier_id = f.supplier_id
LEFT JOIN dim_city ci ON ci.city_id = s.city_id
LEFT JOIN dim_country co ON co.country_id = ci.country_id
GROUP BY co.country_name
