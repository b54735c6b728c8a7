-- The years between a person's screening years, per district.
-- uses: typed_exams, person_profile
WITH gaps AS (
    SELECT id, exam_year - lag(exam_year) OVER (PARTITION BY id ORDER BY exam_year) AS gap_years
    FROM (SELECT DISTINCT id, exam_year FROM typed_exams WHERE exam_year IS NOT NULL)
),
counts AS (
    SELECT
        coalesce(p.district, '(none)') AS district,
        gap_years,
        count(*) AS intervals,
        count(DISTINCT id) AS people
    FROM gaps
    JOIN person_profile p USING (id)
    WHERE gap_years IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    *,
    sum(intervals) OVER (PARTITION BY district ORDER BY gap_years)
        / sum(intervals) OVER (PARTITION BY district) AS cumulative_share
FROM counts
