-- Category pairs with exactly one side NULL and the lines that carry them.
SELECT product_category, pet_category, count(*) AS lines
FROM mock_data
WHERE (product_category IS NULL) <> (pet_category IS NULL)
GROUP BY product_category, pet_category
