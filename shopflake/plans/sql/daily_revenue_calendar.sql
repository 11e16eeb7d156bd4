-- Every day of the sales period with its rows and revenue, empty days as zero.
WITH days AS (
    SELECT CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE)
           AS sale_date
    FROM sales_fact WHERE sale_date IS NOT NULL
), daily AS (
    SELECT sale_date, count(*) AS lines, sum(total_price) AS rev
    FROM sales_fact WHERE sale_date IS NOT NULL GROUP BY sale_date
)
SELECT d.sale_date, coalesce(x.lines, 0) AS lines,
       CAST(coalesce(x.rev, 0) AS DECIMAL(20,2)) AS total_revenue
FROM days d LEFT JOIN daily x ON x.sale_date = d.sale_date
