-- The receptive rate of the training rows in each segment of five dimensions.
-- uses: training_set
SELECT
    dimension,
    coalesce(category, '(none)') AS segment,
    count(*) AS person_years,
    count(DISTINCT id) AS people,
    count(*) FILTER (label = 1) AS positives,
    positives / person_years AS receptive_rate,
    receptive_rate / (SELECT nullif(avg(label), 0) FROM training_set) AS lift
FROM (
    SELECT
        id,
        label,
        unnest(['district', 'edu', 'eco', 'latest_result', 'age_band']) AS dimension,
        unnest([district, edu::TEXT, eco::TEXT, latest_result::TEXT, band::TEXT]) AS category
    FROM (SELECT *, CASE WHEN age >= 0 THEN age // 5 * 5 END AS band FROM training_set)
)
GROUP BY dimension, category
