-- The labelled person-years that the model learns from.
-- uses: training_profile
SELECT
    id,
    call_year,
    age,
    exam_count,
    latest_result,
    district,
    CASE WHEN edu = -1 OR edu BETWEEN 1 AND 7 THEN edu END AS edu,
    CASE WHEN eco BETWEEN -1 AND 3 THEN eco END AS eco,
    threshold,
    CAST(state IN (2, 3, 8, 9, 11) AS INTEGER) AS label
FROM training_profile
WHERE outcome = 'kept'
