-- Buying customers per month and how many had bought in an earlier month.
WITH pairs AS (
    SELECT DISTINCT customer_id, year(sale_date) * 12 + month(sale_date) - 1 AS idx
    FROM sales_fact WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL
), firsts AS (SELECT customer_id, min(idx) AS first_idx FROM pairs GROUP BY customer_id)
SELECT CAST(idx // 12 AS INTEGER) AS year, CAST(idx % 12 + 1 AS INTEGER) AS month,
       count(*) AS customers, count(*) FILTER (WHERE first_idx < idx) AS returning,
       CAST(count(*) FILTER (WHERE first_idx < idx) AS DOUBLE) / CAST(count(*) AS DOUBLE)
           AS repeat_rate
FROM pairs JOIN firsts USING (customer_id)
GROUP BY idx
