-- Revenue and sale rows per calendar month; NULL dates form one group.
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS orders_cnt
FROM sales_fact GROUP BY 1, 2
