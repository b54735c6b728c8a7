-- The non-zero features of everyone left for the model.
-- uses: scoring_profile, triage_invitees, feature_order
SELECT id, slot, feature, CAST(amount AS DOUBLE) AS feature_value
FROM (
    SELECT
        id,
        unnest([
            'age', 'exam_count', 'latest_result', 'threshold',
            'a_' || district, 'e_' || edu, 'eco_' || eco
        ]) AS feature,
        unnest([age, exam_count, latest_result, threshold, 1, 1, 1]) AS amount
    FROM scoring_profile
    WHERE id IN (SELECT id FROM triage_invitees WHERE reason = 'scored')
)
JOIN feature_order USING (feature)
WHERE amount <> 0
