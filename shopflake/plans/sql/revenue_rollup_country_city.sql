-- Store revenue by country and city, per country and in total.
WITH r AS (
    SELECT co.country_name, ci.city_name, f.total_price
    FROM sales_fact f
    LEFT JOIN dim_store s ON s.store_id = f.store_id
    LEFT JOIN dim_city ci ON ci.city_id = s.city_id
    LEFT JOIN dim_country co ON co.country_id = ci.country_id
)
SELECT 'city' AS level, country_name, city_name, CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue
FROM r GROUP BY country_name, city_name
UNION ALL
SELECT 'country', country_name, NULL, CAST(sum(total_price) AS DECIMAL(20,2)) FROM r GROUP BY country_name
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(total_price) AS DECIMAL(20,2)) FROM r
