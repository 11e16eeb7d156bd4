-- Mean and longest gap in days between consecutive distinct purchase days.
WITH days AS (
    SELECT DISTINCT customer_id, sale_date FROM sales_fact
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
), gaps AS (
    SELECT customer_id, sale_date,
           sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap
    FROM days
)
SELECT customer_id, count(gap) AS gaps,
       CAST(max(sale_date) - min(sale_date) AS DOUBLE) / CAST(count(gap) AS DOUBLE) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY customer_id HAVING count(gap) >= 1
