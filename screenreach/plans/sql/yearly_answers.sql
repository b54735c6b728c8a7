-- Each person-year with the answer of its state.
-- uses: prepare_call_years, state_answers
SELECT y.*, coalesce(a.answer, 'unknown') AS answer
FROM prepare_call_years y
LEFT JOIN state_answers a ON a.state = y.state
