-- Revenue per calendar year; NULL dates form one group.
SELECT CAST(year(sale_date) AS INTEGER) AS year,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue
FROM sales_fact GROUP BY 1
