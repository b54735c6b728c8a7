-- Every call's area: its own, or else the district of the person's newest located visit.
-- uses: typed_exams
SELECT
    c.row_seq,
    present(c.id) AS id,
    coalesce(present(c.area), home.district) AS area,
    CASE
        WHEN present(c.area) IS NOT NULL THEN 'call'
        WHEN home.district IS NOT NULL THEN 'exam'
        ELSE 'none'
    END AS area_source
FROM calls c
LEFT JOIN (
    SELECT id, district
    FROM typed_exams
    WHERE district IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exam_date DESC, row_seq DESC) = 1
) home ON home.id = c.id
