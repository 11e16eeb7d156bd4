-- Distinct buying customers per customer country.
SELECT co.country_name, CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers_cnt
FROM sales_fact f
LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
LEFT JOIN dim_country co ON co.country_id = c.country_id
GROUP BY co.country_name
