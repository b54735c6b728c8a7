-- Every visit with typed fields, its district and its year.
SELECT
    row_seq,
    present(id) AS id,
    coalesce(as_integer(age), -1) AS age,
    nullif(regexp_extract(address, '(?:台南市|臺南市)(.+區)', 1), '') AS district,
    coalesce(as_integer(date_text), -1) AS exam_date,
    as_integer(year_text) AS exam_year,
    coalesce(as_integer(result), -1) AS result
FROM (
    SELECT
        *,
        regexp_replace(exam_date, '[/-]', '', 'g') AS date_text,
        left(exam_date, 3) AS year_text
    FROM exams
)
