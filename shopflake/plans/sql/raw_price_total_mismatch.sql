-- Products whose line totals differ from price times quantity.
SELECT * FROM (
    SELECT sale_product_id, count(*) AS checked,
           count(*) FILTER (WHERE sale_total_price <> product_price * sale_quantity) AS mismatched,
           CAST(max(abs(sale_total_price - product_price * sale_quantity))
                FILTER (WHERE sale_total_price <> product_price * sale_quantity)
                AS DECIMAL(20,2)) AS max_abs_diff
    FROM mock_data
    WHERE sale_product_id IS NOT NULL AND product_price IS NOT NULL
      AND sale_quantity IS NOT NULL AND sale_total_price IS NOT NULL
    GROUP BY sale_product_id
) WHERE mismatched > 0
