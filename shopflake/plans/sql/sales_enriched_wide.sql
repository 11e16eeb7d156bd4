-- One flat row per sale with every dimension attribute resolved by id.
SELECT f.sale_id, f.sale_date, f.quantity, f.total_price, f.product_id,
       p.name AS product_name, p.price AS product_price, p.rating AS product_rating,
       cat.product_category, cat.pet_category, f.customer_id, cu.first_name, cu.last_name,
       cc.country_name AS customer_country, f.store_id, st.name AS store_name,
       sci.city_name AS store_city, sco.country_name AS store_country, f.supplier_id,
       su.name AS supplier_name, uci.city_name AS supplier_city, uco.country_name AS supplier_country
FROM sales_fact f
LEFT JOIN dim_product p ON p.product_id = f.product_id
LEFT JOIN dim_category cat ON cat.category_id = p.category_id
LEFT JOIN dim_customer cu ON cu.customer_id = f.customer_id
LEFT JOIN dim_country cc ON cc.country_id = cu.country_id
LEFT JOIN dim_store st ON st.store_id = f.store_id
LEFT JOIN dim_city sci ON sci.city_id = st.city_id
LEFT JOIN dim_country sco ON sco.country_id = sci.country_id
LEFT JOIN dim_supplier su ON su.supplier_id = f.supplier_id
LEFT JOIN dim_city uci ON uci.city_id = su.city_id
LEFT JOIN dim_country uco ON uco.country_id = uci.country_id
