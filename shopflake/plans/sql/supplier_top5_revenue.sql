-- Five suppliers with the highest revenue; ties broken by id.
SELECT f.supplier_id, s.name AS supplier_name, f.total_revenue
FROM (
    SELECT supplier_id, CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue
    FROM sales_fact GROUP BY supplier_id
    ORDER BY total_revenue DESC NULLS LAST, supplier_id ASC NULLS LAST
    LIMIT 5
) f LEFT JOIN dim_supplier s ON s.supplier_id = f.supplier_id
