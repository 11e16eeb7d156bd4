-- Mean catalogue price over each supplier's sale rows, half up to 6 places.
SELECT supplier_id,
       CASE WHEN cents IS NULL OR n = 0 THEN NULL
            ELSE CAST(sign(cents) * ((2 * abs(cents) * 10000 + n) // (2 * n)) AS DOUBLE) / 1000000
       END AS avg_product_price
FROM (
    SELECT f.supplier_id, CAST(sum(p.price * 100) AS HUGEINT) AS cents, count(p.price) AS n
    FROM sales_fact f LEFT JOIN dim_product p ON p.product_id = f.product_id
    GROUP BY f.supplier_id
)
