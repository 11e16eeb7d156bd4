-- Ten customers with the largest total spend; ties broken by id.
SELECT f.customer_id, c.first_name, c.last_name, f.total_spent
FROM (
    SELECT customer_id, CAST(sum(total_price) AS DECIMAL(20,2)) AS total_spent
    FROM sales_fact GROUP BY customer_id
    ORDER BY total_spent DESC NULLS LAST, customer_id ASC NULLS LAST
    LIMIT 10
) f LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
