-- Lines, distinct lines over all 50 columns (NULL equal to NULL) and repeats.
SELECT CAST(count(*) AS BIGINT) AS lines,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM mock_data)) AS BIGINT) AS distinct_lines,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mock_data)) AS BIGINT)
           AS repeated_lines
FROM mock_data
