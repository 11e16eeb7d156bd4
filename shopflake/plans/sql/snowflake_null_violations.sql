-- NULLs in primary keys and in the country, city and pet type names.
SELECT 'dim_country' AS table_name, 'country_id' AS column_name, count(*) AS rows FROM dim_country WHERE country_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_country' AS table_name, 'country_name' AS column_name, count(*) AS rows FROM dim_country WHERE country_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_city' AS table_name, 'city_id' AS column_name, count(*) AS rows FROM dim_city WHERE city_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_city' AS table_name, 'city_name' AS column_name, count(*) AS rows FROM dim_city WHERE city_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_pet_type' AS table_name, 'pet_type_id' AS column_name, count(*) AS rows FROM dim_pet_type WHERE pet_type_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_pet_type' AS table_name, 'pet_type_name' AS column_name, count(*) AS rows FROM dim_pet_type WHERE pet_type_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, count(*) AS rows FROM dim_customer WHERE customer_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_seller' AS table_name, 'seller_id' AS column_name, count(*) AS rows FROM dim_seller WHERE seller_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_supplier' AS table_name, 'supplier_id' AS column_name, count(*) AS rows FROM dim_supplier WHERE supplier_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_store' AS table_name, 'store_id' AS column_name, count(*) AS rows FROM dim_store WHERE store_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_category' AS table_name, 'category_id' AS column_name, count(*) AS rows FROM dim_category WHERE category_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_product' AS table_name, 'product_id' AS column_name, count(*) AS rows FROM dim_product WHERE product_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'sales_fact' AS table_name, 'sale_id' AS column_name, count(*) AS rows FROM sales_fact WHERE sale_id IS NULL HAVING count(*) > 0
