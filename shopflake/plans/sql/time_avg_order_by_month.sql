-- Mean non-null sale total per month, half up to 6 places, in integer millionths.
SELECT year, month,
       CASE WHEN cents IS NULL THEN NULL
            ELSE CAST(sign(cents) * ((2 * abs(cents) * 10000 + n) // (2 * n)) AS DOUBLE) / 1000000
       END AS avg_order_value
FROM (
    SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
           CAST(sum(total_price * 100) AS HUGEINT) AS cents, count(total_price) AS n
    FROM sales_fact GROUP BY 1, 2
)
