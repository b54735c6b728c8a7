-- The name of the feature in each slot.
-- uses: district_vocabulary
SELECT CAST(row_number() OVER (ORDER BY part, place) - 1 AS INTEGER) AS slot, feature
FROM (
    SELECT
        0 AS part,
        unnest(range(4)) AS place,
        unnest(['age', 'exam_count', 'latest_result', 'threshold']) AS feature
    UNION ALL
    SELECT 1, district_no, 'a_' || district FROM district_vocabulary
    UNION ALL
    SELECT 2, code, 'e_' || code FROM unnest([-1, 1, 2, 3, 4, 5, 6, 7]) AS codes(code)
    UNION ALL
    SELECT 3, code, 'eco_' || code FROM unnest([-1, 0, 1, 2, 3]) AS codes(code)
)
