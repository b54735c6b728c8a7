-- Per year and attempt: the people called that often without a good answer before, and the outcome.
-- uses: clean_calls
WITH attempts AS (
    SELECT
        call_year,
        row_number() OVER in_order AS attempt_no,
        state IN (2, 3, 8, 9, 11) AS wins,
        lead(row_seq) OVER in_order IS NULL AS is_last
    FROM clean_calls
    WHERE id IS NOT NULL
    WINDOW in_order AS (PARTITION BY id, call_year ORDER BY row_seq)
    QUALIFY count(*) FILTER (wins) OVER in_order = CAST(wins AS INTEGER)
)
SELECT
    call_year,
    attempt_no,
    count(*) FILTER (wins) AS won,
    count(*) FILTER (is_last AND NOT wins) AS given_up,
    count(*) AS tried,
    won / tried AS win_rate
FROM attempts
GROUP BY call_year, attempt_no
