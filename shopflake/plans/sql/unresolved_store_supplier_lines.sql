-- Lines and revenue whose store or supplier natural key has a missing part.
SELECT 'store' AS entity,
       count(*) FILTER (WHERE store_name IS NULL OR store_city IS NULL OR store_country IS NULL)
           AS lines,
       CAST(sum(sale_total_price) FILTER (WHERE store_name IS NULL OR store_city IS NULL
                                          OR store_country IS NULL) AS DECIMAL(20,2)) AS revenue
FROM mock_data
UNION ALL
SELECT 'supplier',
       count(*) FILTER (WHERE supplier_name IS NULL OR supplier_city IS NULL
                        OR supplier_country IS NULL),
       CAST(sum(sale_total_price) FILTER (WHERE supplier_name IS NULL OR supplier_city IS NULL
                                          OR supplier_country IS NULL) AS DECIMAL(20,2))
FROM mock_data
