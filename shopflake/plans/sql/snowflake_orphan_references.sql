-- Non-null references to no row of the referenced table.
SELECT 'dim_city' AS child_table, 'country_id' AS child_column, CAST(x.country_id AS BIGINT) AS missing_id, count(*) AS rows
FROM dim_city x WHERE x.country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_country y WHERE y.country_id = x.country_id)
GROUP BY x.country_id
UNION ALL
SELECT 'dim_customer' AS child_table, 'country_id' AS child_column, CAST(x.country_id AS BIGINT) AS missing_id, count(*) AS rows
FROM dim_customer x WHERE x.country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_country y WHERE y.country_id = x.country_id)
GROUP BY x.country_id
UNION ALL
SELECT 'dim_customer' AS child_table, 'pet_type_id' AS child_column, CAST(x.pet_type_id AS BIGINT) AS missing_id, count(*) AS rows
FROM dim_customer x WHERE x.pet_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_pet_type y WHERE y.pet_type_id = x.pet_type_id)
GROUP BY x.pet_type_id
UNION ALL
SELECT 'dim_seller' AS child_table, 'country_id' AS child_column, CAST(x.country_id AS BIGINT) AS missing_id, count(*) AS rows
FROM dim_seller x WHERE x.country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_country y WHERE y.country_id = x.country_id)
GROUP BY x.country_id
UNION ALL
SELECT 'dim_supplier' AS child_table, 'city_id' AS child_column, CAST(x.city_id AS BIGINT) AS missing_id, count(*) AS rows
FROM dim_supplier x WHERE x.city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_city y WHERE y.city_id = x.city_id)
GROUP BY x.city_id
UNION ALL
SELECT 'dim_store' AS child_table, 'city_id' AS child_column, CAST(x.city_id AS BIGINT) AS missing_id, count(*) AS rows
FROM dim_store x WHERE x.city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_city y WHERE y.city_id = x.city_id)
GROUP BY x.city_id
UNION ALL
SELECT 'dim_product' AS child_table, 'category_id' AS child_column, CAST(x.category_id AS BIGINT) AS missing_id, count(*) AS rows
FROM dim_product x WHERE x.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_category y WHERE y.category_id = x.category_id)
GROUP BY x.category_id
UNION ALL
SELECT 'sales_fact' AS child_table, 'customer_id' AS child_column, CAST(x.customer_id AS BIGINT) AS missing_id, count(*) AS rows
FROM sales_fact x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer y WHERE y.customer_id = x.customer_id)
GROUP BY x.customer_id
UNION ALL
SELECT 'sales_fact' AS child_table, 'seller_id' AS child_column, CAST(x.seller_id AS BIGINT) AS missing_id, count(*) AS rows
FROM sales_fact x WHERE x.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_seller y WHERE y.seller_id = x.seller_id)
GROUP BY x.seller_id
UNION ALL
SELECT 'sales_fact' AS child_table, 'supplier_id' AS child_column, CAST(x.supplier_id AS BIGINT) AS missing_id, count(*) AS rows
FROM sales_fact x WHERE x.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_supplier y WHERE y.supplier_id = x.supplier_id)
GROUP BY x.supplier_id
UNION ALL
SELECT 'sales_fact' AS child_table, 'store_id' AS child_column, CAST(x.store_id AS BIGINT) AS missing_id, count(*) AS rows
FROM sales_fact x WHERE x.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store y WHERE y.store_id = x.store_id)
GROUP BY x.store_id
UNION ALL
SELECT 'sales_fact' AS child_table, 'product_id' AS child_column, CAST(x.product_id AS BIGINT) AS missing_id, count(*) AS rows
FROM sales_fact x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product y WHERE y.product_id = x.product_id)
GROUP BY x.product_id
