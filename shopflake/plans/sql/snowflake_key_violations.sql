-- Key values held by more than one row, per primary key and unique rule.
SELECT 'dim_country' AS table_name, 'country_id' AS key_columns, CAST(country_id AS VARCHAR) AS key_value,
       count(*) AS rows
FROM dim_country WHERE country_id IS NOT NULL
GROUP BY country_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_city' AS table_name, 'city_id' AS key_columns, CAST(city_id AS VARCHAR) AS key_value,
       count(*) AS rows
FROM dim_city WHERE city_id IS NOT NULL
GROUP BY city_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_pet_type' AS table_name, 'pet_type_id' AS key_columns, CAST(pet_type_id AS VARCHAR) AS key_value,
       count(*) AS rows
FROM dim_pet_type WHERE pet_type_id IS NOT NULL
GROUP BY pet_type_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_id' AS key_columns, CAST(customer_id AS VARCHAR) AS key_value,
       count(*) AS rows
FROM dim_customer WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_seller' AS table_name, 'seller_id' AS key_columns, CAST(seller_id AS VARCHAR) AS key_value,
       count(*) AS rows
FROM dim_seller WHERE seller_id IS NOT NULL
GROUP BY seller_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_supplier' AS table_name, 'supplier_id' AS key_columns, CAST(supplier_id AS VARCHAR) AS key_value,
       count(*) AS rows
FROM dim_supplier WHERE supplier_id IS NOT NULL
GROUP BY supplier_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_store' AS table_name, 'store_id' AS key_columns, CAST(store_id AS VARCHAR) AS key_value,
       count(*) AS rows
FROM dim_store WHERE store_id IS NOT NULL
GROUP BY store_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_category' AS table_name, 'category_id' AS key_columns, CAST(category_id AS VARCHAR) AS key_value,
       count(*) AS rows
FROM dim_category WHERE category_id IS NOT NULL
GROUP BY category_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_product' AS table_name, 'product_id' AS key_columns, CAST(product_id AS VARCHAR) AS key_value,
       count(*) AS rows
FROM dim_product WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'sales_fact' AS table_name, 'sale_id' AS key_columns, CAST(sale_id AS VARCHAR) AS key_value,
       count(*) AS rows
FROM sales_fact WHERE sale_id IS NOT NULL
GROUP BY sale_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_country' AS table_name, 'country_name' AS key_columns, CAST(country_name AS VARCHAR) AS key_value,
       count(*) AS rows
FROM dim_country WHERE country_name IS NOT NULL
GROUP BY country_name HAVING count(*) > 1
UNION ALL
SELECT 'dim_city' AS table_name, 'city_name,country_id' AS key_columns, CAST(city_name AS VARCHAR) || '|' || CAST(country_id AS VARCHAR) AS key_value,
       count(*) AS rows
FROM dim_city WHERE city_name IS NOT NULL AND country_id IS NOT NULL
GROUP BY city_name, country_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_pet_type' AS table_name, 'pet_type_name' AS key_columns, CAST(pet_type_name AS VARCHAR) AS key_value,
       count(*) AS rows
FROM dim_pet_type WHERE pet_type_name IS NOT NULL
GROUP BY pet_type_name HAVING count(*) > 1
UNION ALL
SELECT 'dim_category' AS table_name, 'product_category,pet_category' AS key_columns, CAST(product_category AS VARCHAR) || '|' || CAST(pet_category AS VARCHAR) AS key_value,
       count(*) AS rows
FROM dim_category WHERE product_category IS NOT NULL AND pet_category IS NOT NULL
GROUP BY product_category, pet_category HAVING count(*) > 1
