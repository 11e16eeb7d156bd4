-- Per customer: first and last sale, rows, active days, spend and distinct products.
SELECT customer_id, min(sale_date) AS first_sale, max(sale_date) AS last_sale, count(*) AS lines,
       count(DISTINCT sale_date) AS active_days,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS total_spent,
       count(DISTINCT product_id) AS products
FROM sales_fact WHERE customer_id IS NOT NULL GROUP BY customer_id
