-- Revenue, rows and revenue rank (ties share; NULL revenue last) per seller.
WITH s AS (
    SELECT seller_id, CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue,
           count(*) AS orders_cnt
    FROM sales_fact GROUP BY seller_id
)
SELECT s.seller_id, d.first_name, d.last_name, c.country_name, s.total_revenue, s.orders_cnt,
       CAST(rank() OVER (ORDER BY s.total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM s LEFT JOIN dim_seller d ON d.seller_id = s.seller_id
LEFT JOIN dim_country c ON c.country_id = d.country_id
