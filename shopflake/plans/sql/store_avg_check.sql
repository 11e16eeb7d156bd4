-- Revenue divided by sale rows per store, half up to cents, in integer cents.
SELECT g.store_id, s.name AS store_name,
       CAST(CASE WHEN g.cents IS NULL THEN NULL
                 ELSE sign(g.cents) * ((2 * abs(g.cents) + g.n) // (2 * g.n)) END
            / 100.0 AS DECIMAL(20,2)) AS avg_check
FROM (
    SELECT store_id, CAST(sum(total_price * 100) AS HUGEINT) AS cents, count(*) AS n
    FROM sales_fact GROUP BY store_id
) g LEFT JOIN dim_store s ON s.store_id = g.store_id
