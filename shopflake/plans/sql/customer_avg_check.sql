-- Revenue divided by sale rows per customer, half up to cents, in integer cents.
SELECT g.customer_id, c.first_name, c.last_name,
       CAST(CASE WHEN g.cents IS NULL THEN NULL
                 ELSE sign(g.cents) * ((2 * abs(g.cents) + g.n) // (2 * g.n)) END
            / 100.0 AS DECIMAL(20,2)) AS avg_check
FROM (
    SELECT customer_id, CAST(sum(total_price * 100) AS HUGEINT) AS cents, count(*) AS n
    FROM sales_fact GROUP BY customer_id
) g LEFT JOIN dim_customer c ON c.customer_id = g.customer_id
