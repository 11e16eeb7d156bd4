-- Customer ids whose lines disagree on email, names or country.
SELECT * FROM (
    SELECT sale_customer_id, count(*) AS lines, count(DISTINCT customer_email) AS emails,
           count(DISTINCT customer_first_name) AS first_names,
           count(DISTINCT customer_last_name) AS last_names,
           count(DISTINCT customer_country) AS countries
    FROM mock_data WHERE sale_customer_id IS NOT NULL GROUP BY sale_customer_id
) WHERE emails > 1 OR first_names > 1 OR last_names > 1 OR countries > 1
