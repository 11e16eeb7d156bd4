WITH s AS (
  SELECT customer_id, date_trunc('month', sale_date) AS m, total_price,
         min(date_trunc('month', sale_date)) OVER (PARTITION BY customer_id) AS c
  FROM sales_fact WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
n AS (SELECT c, count(DISTINCT customer_id) AS size FROM s GROUP BY c)
SELECT CAST(s.c AS DATE) AS cohort_month, CAST(date_diff('month', s.c, s.m) AS INT) AS months_since,
       any_value(n.size) AS cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / any_value(n.size) AS retention,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue
FROM s JOIN n USING (c) GROUP BY s.c, s.m
