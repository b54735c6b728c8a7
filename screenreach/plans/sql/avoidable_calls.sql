-- Past calls by the reason that the rules give on the records of earlier years.
-- uses: yearly_answers, profile_at_call
WITH judged AS (
    SELECT
        y.*,
        CASE
            WHEN y.item = 4 THEN 'first_time'
            WHEN p.id IS NULL THEN 'no_history'
            WHEN p.district IS NULL THEN 'no_address'
            WHEN p.exam_count >= p.threshold THEN 'regular'
            WHEN y.recent_state IN (1, 10, 12) THEN 'unreachable'
            WHEN y.recent_state = 5 THEN 'refused'
            ELSE 'open'
        END AS reason
    FROM (
        SELECT *, (
            SELECT max(earlier.state) FROM yearly_answers earlier
            WHERE earlier.id = called.id AND called.call_year - earlier.call_year BETWEEN 1 AND 4
        ) AS recent_state
        FROM yearly_answers called
    ) y
    LEFT JOIN profile_at_call p ON p.id = y.id AND p.call_year = y.call_year
)
SELECT
    call_year,
    reason,
    count(*) AS person_years,
    count(*) FILTER (answer = 'receptive') AS receptive,
    CAST(sum(call_count) AS BIGINT) AS calls,
    sum(call_count) / sum(sum(call_count)) OVER (PARTITION BY call_year) AS call_share
FROM judged
GROUP BY call_year, reason
