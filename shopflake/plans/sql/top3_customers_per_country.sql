-- Three biggest spenders per customer country, ties sharing a rank.
WITH s AS (
    SELECT co.country_name, f.customer_id, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_spent
    FROM sales_fact f
    LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
    LEFT JOIN dim_country co ON co.country_id = c.country_id
    WHERE f.customer_id IS NOT NULL
    GROUP BY co.country_name, f.customer_id
)
SELECT * FROM (
    SELECT country_name, customer_id, total_spent,
           CAST(rank() OVER (PARTITION BY country_name ORDER BY total_spent DESC NULLS LAST)
                AS INTEGER) AS rank
    FROM s
) WHERE rank <= 3
