-- How many of each year's newcomers were screened a given number of years later.
-- uses: typed_exams
WITH visits AS (
    SELECT DISTINCT id, if(exam_year BETWEEN 80 AND 150, exam_year, NULL) AS exam_year
    FROM typed_exams
    WHERE id IS NOT NULL AND exam_year IS NOT NULL
), placed AS (
    SELECT *, min(exam_year) OVER own AS first_year, max(exam_year) OVER own AS last_year
    FROM visits
    WINDOW own AS (PARTITION BY id, exam_year IS NULL)
)
SELECT
    first_year,
    exam_year - first_year AS years_on,
    count(*) AS people,
    count(*) FILTER (exam_year = last_year) AS last_seen,
    cohort_size,
    people / cohort_size AS attend_rate,
    if(first_year IS NULL, 'implausible year', 'plausible') AS year_status
FROM (SELECT *, count(DISTINCT id) OVER (PARTITION BY first_year) AS cohort_size FROM placed)
GROUP BY first_year, exam_year, cohort_size
