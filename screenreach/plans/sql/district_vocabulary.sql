-- The training districts, numbered in code point order.
-- uses: training_set
SELECT district, CAST(row_number() OVER (ORDER BY district) - 1 AS INTEGER) AS district_no
FROM (SELECT DISTINCT district FROM training_set WHERE district IS NOT NULL)
