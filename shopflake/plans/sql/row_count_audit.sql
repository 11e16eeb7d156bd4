-- Row counts of the raw input tables and every warehouse table.
SELECT 'mock_data' AS table_name, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'raw_csv_lines', count(*) FROM raw_csv_lines
UNION ALL SELECT 'dim_country', count(*) FROM dim_country
UNION ALL SELECT 'dim_city', count(*) FROM dim_city
UNION ALL SELECT 'dim_pet_type', count(*) FROM dim_pet_type
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'dim_supplier', count(*) FROM dim_supplier
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_category', count(*) FROM dim_category
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'sales_fact', count(*) FROM sales_fact
