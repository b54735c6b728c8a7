-- The non-zero features of every training row.
-- uses: training_set, feature_order
SELECT id, call_year, slot, feature, CAST(amount AS DOUBLE) AS feature_value, label
FROM (
    SELECT
        *,
        unnest([
            'age', 'exam_count', 'latest_result', 'threshold',
            'a_' || district, 'e_' || edu, 'eco_' || eco
        ]) AS feature,
        unnest([age, exam_count, latest_result, threshold, 1, 1, 1]) AS amount
    FROM training_set
)
JOIN feature_order USING (feature)
WHERE amount <> 0
