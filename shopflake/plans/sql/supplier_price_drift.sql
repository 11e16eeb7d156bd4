WITH q AS (
  SELECT supplier_id, product_id, CAST(date_trunc('quarter', sale_date) AS DATE) AS quarter,
         CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(total_price) AS DOUBLE) / sum(quantity) AS mean_price
  FROM sales_fact
  WHERE supplier_id IS NOT NULL AND product_id IS NOT NULL AND total_price IS NOT NULL AND quantity > 0
    AND sale_date IS NOT NULL
  GROUP BY ALL)
SELECT q.*, lag(quarter) OVER w AS prev_quarter, lag(mean_price) OVER w AS prev_price,
       mean_price / nullif(lag(mean_price) OVER w, 0) AS price_ratio
FROM q WINDOW w AS (PARTITION BY supplier_id, product_id ORDER BY quarter)
