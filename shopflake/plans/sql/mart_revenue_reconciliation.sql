-- Each revenue breakdown mart, grouped as its own definition says, sums to the fact total.
WITH total AS (SELECT CAST(sum(total_price) AS DECIMAL(20,2)) AS fact_revenue FROM sales_fact),
by_category AS (
    SELECT c.product_category, c.pet_category, sum(f.total_price) AS r
    FROM sales_fact f LEFT JOIN dim_product p ON p.product_id = f.product_id
    LEFT JOIN dim_category c ON c.category_id = p.category_id GROUP BY 1, 2
), by_month AS (
    SELECT year(sale_date), month(sale_date), sum(total_price) AS r FROM sales_fact GROUP BY 1, 2
), by_year AS (
    SELECT year(sale_date), sum(total_price) AS r FROM sales_fact GROUP BY 1
), by_store_place AS (
    SELECT ci.city_name, co.country_name, sum(f.total_price) AS r
    FROM sales_fact f LEFT JOIN dim_store s ON s.store_id = f.store_id
    LEFT JOIN dim_city ci ON ci.city_id = s.city_id
    LEFT JOIN dim_country co ON co.country_id = ci.country_id GROUP BY 1, 2
), by_supplier_country AS (
    SELECT co.country_name, sum(f.total_price) AS r
    FROM sales_fact f LEFT JOIN dim_supplier s ON s.supplier_id = f.supplier_id
    LEFT JOIN dim_city ci ON ci.city_id = s.city_id
    LEFT JOIN dim_country co ON co.country_id = ci.country_id GROUP BY 1
), m AS (
    SELECT 'product_revenue_by_category' AS mart, CAST(sum(r) AS DECIMAL(20,2)) AS mart_revenue FROM by_category
    UNION ALL SELECT 'time_monthly_yearly_trends', CAST(sum(r) AS DECIMAL(20,2)) FROM by_month
    UNION ALL SELECT 'time_revenue_by_year', CAST(sum(r) AS DECIMAL(20,2)) FROM by_year
    UNION ALL SELECT 'store_sales_by_city_country', CAST(sum(r) AS DECIMAL(20,2)) FROM by_store_place
    UNION ALL SELECT 'supplier_sales_by_country', CAST(sum(r) AS DECIMAL(20,2)) FROM by_supplier_country
)
SELECT mart, mart_revenue, fact_revenue, mart_revenue IS NOT DISTINCT FROM fact_revenue AS matches
FROM m, total
