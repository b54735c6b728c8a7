-- The total variation distance between training and scoring rows, per feature.
-- uses: training_set, scoring_profile, triage_invitees
WITH both_sets AS (
    SELECT true AS is_training, age, exam_count, latest_result, threshold, district, edu, eco
    FROM training_set
    UNION ALL
    SELECT
        false, age, exam_count, latest_result, threshold, district,
        CASE WHEN edu = -1 OR edu BETWEEN 1 AND 7 THEN edu END,
        CASE WHEN eco BETWEEN -1 AND 3 THEN eco END
    FROM scoring_profile
    WHERE id IN (SELECT id FROM triage_invitees WHERE reason = 'scored')
),
counts AS (
    SELECT
        place,
        count(*) FILTER (is_training) AS trained,
        count(*) FILTER (NOT is_training) AS scored
    FROM (
        SELECT
            is_training,
            unnest(range(7)) AS place,
            unnest([
                age::TEXT, exam_count::TEXT, latest_result::TEXT, threshold::TEXT,
                district, edu::TEXT, eco::TEXT
            ]) AS category
        FROM both_sets
    )
    GROUP BY place, category
),
features AS (
    SELECT
        unnest(range(7)) AS place,
        unnest(['age', 'exam_count', 'latest_result', 'threshold', 'district', 'edu', 'eco'])
            AS feature,
        (SELECT count(*) FROM both_sets WHERE is_training) AS training_rows,
        (SELECT count(*) FROM both_sets WHERE NOT is_training) AS scoring_rows
)
SELECT
    feature,
    training_rows,
    scoring_rows,
    sum(abs(trained / nullif(training_rows, 0) - scored / nullif(scoring_rows, 0))) / 2 AS drift,
    CAST(coalesce(sum(scored) FILTER (trained = 0), 0) AS BIGINT) AS novel_rows
FROM features
LEFT JOIN counts USING (place)
GROUP BY feature, training_rows, scoring_rows
