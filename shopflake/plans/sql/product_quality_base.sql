-- Per sold product: name, rating, reviews, units and revenue.
SELECT u.product_id, p.name AS product_name, p.rating, p.reviews,
       CAST(u.total_quantity_sold AS BIGINT) AS total_quantity_sold, u.total_revenue
FROM (
    SELECT product_id, sum(quantity) AS total_quantity_sold,
           CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue
    FROM sales_fact GROUP BY product_id
) u LEFT JOIN dim_product p ON p.product_id = u.product_id
