-- Each person's visits in one row.
-- uses: prepare_exams
SELECT
    id,
    max(e.age) OVER person AS age,
    count(*) OVER person AS exam_count,
    result AS latest_result,
    district,
    edu,
    eco,
    min(exam_year) OVER person AS first_year
FROM prepare_exams e
WHERE id IS NOT NULL
WINDOW person AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exam_date DESC, row_seq DESC) = 1
