-- Ten products with the most units sold; ties broken by id.
SELECT f.product_id, p.name AS product_name, f.total_quantity, f.total_revenue
FROM (
    SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity,
           CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue
    FROM sales_fact GROUP BY product_id
    ORDER BY total_quantity DESC NULLS LAST, product_id ASC NULLS LAST
    LIMIT 10
) f LEFT JOIN dim_product p ON p.product_id = f.product_id
