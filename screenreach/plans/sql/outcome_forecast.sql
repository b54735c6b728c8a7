-- Ten steps of each area's chain of answers, from the latest year.
-- uses: yearly_answers, outcome_transitions, record_horizon
WITH RECURSIVE starting AS (
    SELECT area, possible AS answer, CAST(count(*) FILTER (y.answer = possible) AS DOUBLE) AS people
    FROM (
        SELECT
            *,
            unnest(['receptive', 'unreceptive', 'refused', 'unreachable', 'unknown']) AS possible
        FROM yearly_answers
        WHERE call_year = (SELECT latest_year FROM record_horizon)
    ) y
    GROUP BY area, possible
),
moves AS (
    SELECT area, from_answer, to_answer, probability FROM outcome_transitions
    UNION ALL
    SELECT area, answer, answer, CAST(NOT EXISTS (
        SELECT 1 FROM outcome_transitions t WHERE t.area = s.area AND t.from_answer = s.answer
    ) AS DOUBLE)
    FROM starting s
),
steps (area, years_ahead, answer, expected_people) AS (
    SELECT area, 0, answer, people FROM starting
    UNION ALL
    SELECT s.area, s.years_ahead + 1, m.to_answer, sum(s.expected_people * m.probability)
    FROM steps s
    JOIN moves m ON m.area = s.area AND m.from_answer = s.answer
    WHERE s.years_ahead < 10
    GROUP BY s.area, s.years_ahead, m.to_answer
)
SELECT * FROM steps WHERE years_ahead > 0
