-- People with a visit recorded twice, and whether only that makes them regular.
-- uses: typed_exams
SELECT *, coalesce(exam_count >= threshold AND visit_count < threshold, false) AS falsely_regular
FROM (
    SELECT
        id,
        count(*) AS exam_count,
        count(DISTINCT nullif(exam_date, -1)) + count(*) FILTER (exam_date = -1) AS visit_count,
        CAST(floor(((SELECT max(exam_year) FROM typed_exams) - min(exam_year) - 1) / 2) AS INTEGER)
            AS threshold
    FROM typed_exams
    WHERE id IS NOT NULL
    GROUP BY id
)
WHERE visit_count < exam_count
