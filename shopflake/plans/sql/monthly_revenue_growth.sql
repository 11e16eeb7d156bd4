-- Monthly revenue with the previous calendar month's revenue and relative change.
WITH m AS (
    SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
           CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue
    FROM sales_fact WHERE sale_date IS NOT NULL GROUP BY 1, 2
)
SELECT m.year, m.month, m.total_revenue, p.total_revenue AS prev_revenue,
       CASE WHEN p.total_revenue <> 0
            THEN CAST(m.total_revenue - p.total_revenue AS DOUBLE) / CAST(p.total_revenue AS DOUBLE)
       END AS growth
FROM m LEFT JOIN m p ON p.year * 12 + p.month + 1 = m.year * 12 + m.month
