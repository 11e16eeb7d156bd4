-- Revenue and rows for every (category, year) with all subtotals and the grand total.
WITH r AS (
    SELECT c.product_category, CAST(year(f.sale_date) AS INTEGER) AS year, f.total_price
    FROM sales_fact f
    LEFT JOIN dim_product p ON p.product_id = f.product_id
    LEFT JOIN dim_category c ON c.category_id = p.category_id
)
SELECT product_category, year, false AS cat_all, false AS year_all,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue, count(*) AS orders_cnt
FROM r GROUP BY product_category, year
UNION ALL
SELECT product_category, NULL, false, true, CAST(sum(total_price) AS DECIMAL(20,2)), count(*)
FROM r GROUP BY product_category
UNION ALL
SELECT NULL, year, true, false, CAST(sum(total_price) AS DECIMAL(20,2)), count(*) FROM r GROUP BY year
UNION ALL
SELECT NULL, NULL, true, true, CAST(sum(total_price) AS DECIMAL(20,2)), count(*) FROM r
