-- People whose refusal or latest answer is hidden by a higher recent state.
-- uses: clean_calls, record_horizon, state_answers
SELECT p.*, highest.answer IS DISTINCT FROM latest.answer AS answer_differs
FROM (
    SELECT
        id,
        max(state) AS highest_state,
        last(state ORDER BY call_year, row_seq) AS latest_state,
        max(call_year) AS latest_call_year,
        bool_or(state = 5) AND max(state) <> 5 AS refusal_hidden
    FROM clean_calls
    WHERE id IS NOT NULL AND coalesce(call_year >= (SELECT recent_from FROM record_horizon), true)
    GROUP BY id
) p
LEFT JOIN state_answers highest ON highest.state = p.highest_state
LEFT JOIN state_answers latest ON latest.state = p.latest_state
WHERE refusal_hidden OR answer_differs
