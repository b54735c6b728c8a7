-- The newest exam year, the span of the raw call log, and the first recent year.
-- uses: typed_exams
WITH years AS (
    SELECT
        (SELECT max(exam_year) FROM typed_exams) AS latest_year,
        min(logged) AS first_call_year,
        max(logged) AS last_call_year,
        max(logged) - min(logged) + 1 AS log_years
    FROM (
        SELECT as_integer(year_text) AS logged
        FROM (SELECT left(trace_time, 3) AS year_text FROM calls)
    )
    WHERE logged >= 100
)
SELECT *, CASE WHEN log_years >= 4 THEN latest_year - 3 END AS recent_from
FROM years
