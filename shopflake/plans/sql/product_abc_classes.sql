WITH p AS (
  SELECT product_id, CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue
  FROM sales_fact WHERE product_id IS NOT NULL GROUP BY product_id),
r AS (
  SELECT product_id, row_number() OVER w AS revenue_rank,
         coalesce(sum(total_revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above,
         sum(total_revenue) OVER () AS everything
  FROM p WHERE total_revenue > 0 WINDOW w AS (ORDER BY total_revenue DESC, product_id))
SELECT p.product_id, p.total_revenue, r.revenue_rank,
       CASE WHEN r.above * 100 < r.everything * 80 THEN 'A'
            WHEN r.above * 100 < r.everything * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM p LEFT JOIN r USING (product_id)
