-- Five best-selling products by units per category pair, ties sharing a rank.
WITH u AS (
    SELECT c.product_category, c.pet_category, f.product_id, CAST(sum(f.quantity) AS BIGINT) AS units
    FROM sales_fact f
    LEFT JOIN dim_product p ON p.product_id = f.product_id
    LEFT JOIN dim_category c ON c.category_id = p.category_id
    WHERE f.product_id IS NOT NULL
    GROUP BY c.product_category, c.pet_category, f.product_id
)
SELECT * FROM (
    SELECT product_category, pet_category, product_id, units,
           CAST(rank() OVER (PARTITION BY product_category, pet_category
                             ORDER BY units DESC NULLS LAST) AS INTEGER) AS rank
    FROM u
) WHERE rank <= 5
