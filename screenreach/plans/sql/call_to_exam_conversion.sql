-- How many called people had an exam in the same or the next year.
-- uses: yearly_answers, typed_exams, record_horizon
SELECT
    call_year,
    item,
    answer,
    count(*) AS person_years,
    count(*) FILTER (came) AS attended,
    attended / person_years AS attend_rate,
    coalesce(call_year < (SELECT latest_year FROM record_horizon), false) AS fully_observed
FROM (
    SELECT
        *,
        EXISTS (
            SELECT 1 FROM typed_exams e
            WHERE e.id = y.id AND e.exam_year BETWEEN y.call_year AND y.call_year + 1
        ) AS came
    FROM yearly_answers y
)
GROUP BY call_year, item, answer
