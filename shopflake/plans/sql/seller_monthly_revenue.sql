-- Revenue and sale rows per seller and calendar month.
SELECT f.seller_id, s.first_name, s.last_name, f.year, f.month, f.total_revenue, f.orders_cnt
FROM (
    SELECT seller_id, CAST(year(sale_date) AS INTEGER) AS year,
           CAST(month(sale_date) AS INTEGER) AS month,
           CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue, count(*) AS orders_cnt
    FROM sales_fact WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3
) f LEFT JOIN dim_seller s ON s.seller_id = f.seller_id
