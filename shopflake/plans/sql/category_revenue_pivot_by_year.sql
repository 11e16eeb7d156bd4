-- Revenue per product category in each year 2019 to 2024 as columns.
SELECT c.product_category,
       CAST(sum(f.total_price) FILTER (WHERE year(f.sale_date) = 2019) AS DECIMAL(20,2)) AS y2019,
       CAST(sum(f.total_price) FILTER (WHERE year(f.sale_date) = 2020) AS DECIMAL(20,2)) AS y2020,
       CAST(sum(f.total_price) FILTER (WHERE year(f.sale_date) = 2021) AS DECIMAL(20,2)) AS y2021,
       CAST(sum(f.total_price) FILTER (WHERE year(f.sale_date) = 2022) AS DECIMAL(20,2)) AS y2022,
       CAST(sum(f.total_price) FILTER (WHERE year(f.sale_date) = 2023) AS DECIMAL(20,2)) AS y2023,
       CAST(sum(f.total_price) FILTER (WHERE year(f.sale_date) = 2024) AS DECIMAL(20,2)) AS y2024
FROM sales_fact f
LEFT JOIN dim_product p ON p.product_id = f.product_id
LEFT JOIN dim_category c ON c.category_id = p.category_id
GROUP BY c.product_category
