-- Pearson correlation of rating and units sold over sold products; NULL without variance.
WITH pts AS (
    SELECT CAST(p.rating AS DOUBLE) AS x, CAST(u.units AS DOUBLE) AS y
    FROM (SELECT product_id, sum(quantity) AS units FROM sales_fact GROUP BY product_id) u
    LEFT JOIN dim_product p ON p.product_id = u.product_id
    WHERE p.rating IS NOT NULL AND u.units IS NOT NULL
)
SELECT CASE WHEN count(*) = 0 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL
            ELSE corr(x, y) END AS rating_sales_corr
FROM pts
