-- Store revenue per store city and country.
SELECT ci.city_name, co.country_name, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_revenue
FROM sales_fact f
LEFT JOIN dim_store s ON s.store_id = f.store_id
LEFT JOIN dim_city ci ON ci.city_id = s.city_id
LEFT JOIN dim_country co ON co.country_id = ci.country_id
GROUP BY ci.city_name, co.country_name
