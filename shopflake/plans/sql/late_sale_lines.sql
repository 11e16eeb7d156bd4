WITH d AS (SELECT sale_id, max(sale_date) AS latest FROM sales_fact WHERE sale_id IS NOT NULL GROUP BY sale_id),
b AS (SELECT sale_id, max(latest) OVER (ORDER BY sale_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before FROM d)
SELECT f.sale_id, f.sale_date, b.latest_before,
       CAST(date_diff('day', f.sale_date, b.latest_before) AS INT) AS days_late
FROM sales_fact f JOIN b USING (sale_id)
WHERE f.sale_date < b.latest_before
