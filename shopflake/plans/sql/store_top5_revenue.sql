-- Five stores with the highest revenue; ties broken by id.
SELECT f.store_id, s.name AS store_name, f.total_revenue
FROM (
    SELECT store_id, CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue
    FROM sales_fact GROUP BY store_id
    ORDER BY total_revenue DESC NULLS LAST, store_id ASC NULLS LAST
    LIMIT 5
) f LEFT JOIN dim_store s ON s.store_id = f.store_id
