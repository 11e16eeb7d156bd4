-- Revenue and sale rows per store and day of week, 1 = Sunday .. 7 = Saturday.
SELECT f.store_id, s.name AS store_name, f.weekday, f.total_revenue, f.orders_cnt
FROM (
    SELECT store_id, CAST(dayofweek(sale_date) + 1 AS INTEGER) AS weekday,
           CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue, count(*) AS orders_cnt
    FROM sales_fact WHERE sale_date IS NOT NULL GROUP BY 1, 2
) f LEFT JOIN dim_store s ON s.store_id = f.store_id
