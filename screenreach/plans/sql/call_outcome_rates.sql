-- Calls, people and answers per year and area.
-- uses: clean_calls, state_answers
WITH rates AS (
    SELECT
        call_year,
        area,
        count(*) AS call_count,
        count(DISTINCT id) AS people,
        count(*) FILTER (answer = 'receptive') AS receptive,
        count(*) FILTER (answer = 'unreceptive') AS unreceptive,
        count(*) FILTER (answer = 'refused') AS refused,
        count(*) FILTER (answer = 'unreachable') AS unreachable,
        count(*) FILTER (answer IS NULL) AS unknown_state,
        receptive / call_count AS receptive_rate
    FROM clean_calls
    LEFT JOIN state_answers USING (state)
    GROUP BY call_year, area
)
SELECT r.*, earlier.receptive_rate AS prior_rate
FROM rates r
LEFT JOIN rates earlier ON earlier.area = r.area AND earlier.call_year = r.call_year - 1
