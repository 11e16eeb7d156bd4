-- Each store's share of its country's store revenue per month.
WITH per AS (
    SELECT CAST(year(f.sale_date) AS INTEGER) AS year, CAST(month(f.sale_date) AS INTEGER) AS month,
           co.country_name, f.store_id, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS store_revenue
    FROM sales_fact f
    LEFT JOIN dim_store s ON s.store_id = f.store_id
    LEFT JOIN dim_city ci ON ci.city_id = s.city_id
    LEFT JOIN dim_country co ON co.country_id = ci.country_id
    WHERE f.sale_date IS NOT NULL AND f.store_id IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT year, month, country_name, store_id, store_revenue, country_revenue,
       CASE WHEN country_revenue <> 0
            THEN CAST(store_revenue AS DOUBLE) / CAST(country_revenue AS DOUBLE) END AS share
FROM (SELECT *, CAST(sum(store_revenue) OVER (PARTITION BY year, month, country_name)
                     AS DECIMAL(20,2)) AS country_revenue FROM per)
