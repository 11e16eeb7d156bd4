-- Product ids whose lines disagree on name, price or category pair.
SELECT * FROM (
    SELECT sale_product_id, count(*) AS lines, count(DISTINCT product_name) AS names,
           count(DISTINCT product_price) AS prices,
           count(DISTINCT CASE WHEN product_category IS NOT NULL OR pet_category IS NOT NULL
                               THEN coalesce(product_category, chr(1)) || chr(0)
                                    || coalesce(pet_category, chr(1)) END) AS category_pairs
    FROM mock_data WHERE sale_product_id IS NOT NULL GROUP BY sale_product_id
) WHERE names > 1 OR prices > 1 OR category_pairs > 1
