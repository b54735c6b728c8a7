-- Each person-year with a profile of the exams of earlier years.
-- uses: prepare_call_years, prepare_exams
SELECT
    y.id,
    y.call_year,
    y.state,
    y.item,
    max(e.age) OVER known AS age,
    count(*) OVER known AS exam_count,
    e.result AS latest_result,
    e.district,
    e.edu,
    e.eco,
    CAST(floor((y.call_year - min(e.exam_year) OVER known - 1) / 2) AS INTEGER) AS threshold,
    dated.exam_total - count(*) OVER known AS later_exams
FROM prepare_call_years y
JOIN prepare_exams e ON e.id = y.id AND e.exam_year < y.call_year
JOIN (SELECT id, count(exam_year) AS exam_total FROM prepare_exams GROUP BY id) dated
    ON dated.id = y.id
WINDOW known AS (PARTITION BY y.id, y.call_year)
QUALIFY row_number() OVER (known ORDER BY e.exam_date DESC, e.row_seq DESC) = 1
