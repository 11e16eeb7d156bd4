-- Monthly revenue with the running total since the start of its year.
WITH m AS (
    SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
           CAST(sum(total_price) AS DECIMAL(20,2)) AS month_revenue
    FROM sales_fact WHERE sale_date IS NOT NULL GROUP BY 1, 2
)
SELECT year, month, month_revenue,
       CAST(sum(month_revenue) OVER (PARTITION BY year ORDER BY month
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(20,2)) AS running_revenue
FROM m
