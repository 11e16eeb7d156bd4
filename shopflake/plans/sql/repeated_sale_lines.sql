-- Groups of fact rows equal in everything but the sale id.
SELECT min(sale_id) AS first_sale_id, count(*) AS copies, sale_date, customer_id, product_id,
       quantity, total_price
FROM sales_fact
GROUP BY sale_date, customer_id, seller_id, supplier_id, store_id, product_id, quantity, total_price
HAVING count(*) > 1
